"""I/O for input datasets, landed pages, tables and scratch directories."""
