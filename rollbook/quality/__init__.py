"""Queries for data quality issues that pass load validation, and for their impact on the report."""
