"""Profiles of the accounting features: coverage, distributions and redundancy."""
