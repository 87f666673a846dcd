"""Incremental updates to stored tables that produce the same result as a full rebuild."""
