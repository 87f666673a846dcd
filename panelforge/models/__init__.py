"""Models that are fitted on the prepared panels."""
