"""I/O for input tables, stored tables, CSV files and scratch space."""
