"""Escape identifiers and string literals for Spark SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
