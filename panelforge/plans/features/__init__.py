"""Build the feature panel and modelling table by joining the three datasets."""
