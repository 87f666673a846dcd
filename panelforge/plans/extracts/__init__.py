"""Validate raw CSV extracts, each with its own header, and load them into one table."""
