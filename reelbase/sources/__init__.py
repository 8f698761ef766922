"""Readers and writers: landed tables, catalog CSV files and versioned tables."""
