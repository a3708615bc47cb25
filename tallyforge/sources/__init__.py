"""Data I/O: explicit schemas, delimited files, lookup tables, reports and scratch storage."""
