"""Raw file readers and table writers for any file system accessible to Spark."""
