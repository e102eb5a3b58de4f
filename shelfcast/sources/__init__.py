"""Data I/O: declared schemas, source tables, stored tables and the working directory."""
