"""File I/O for any file system that Spark supports."""
