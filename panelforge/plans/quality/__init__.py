"""Data quality reports on dropped, superseded and unparseable data, to catch silent data loss."""
