"""I/O for input files, stored tables, the data lake layout and the catalog."""
