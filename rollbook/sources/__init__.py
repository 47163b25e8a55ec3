"""Readers for tables, folder listings and CSV files, and access to the underlying shared storage."""
