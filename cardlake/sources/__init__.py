"""I/O for input tables, landed files, the lake and shared scratch storage."""
