"""Factor returns: rolling statistics, regimes, layouts and common structure."""
