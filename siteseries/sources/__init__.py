"""Readers and writers: raw tables, CSV files, stored HTML and logged JSON."""
