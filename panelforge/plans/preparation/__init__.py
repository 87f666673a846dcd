"""Jobs and intermediate steps that transform the three raw files into clean tables."""
