"""Column expressions: cell parsing, CSV records, month arithmetic and statistics."""
