"""Readers and writers for input tables with declared schemas, CSV files, SQL databases and job outputs."""
