"""Queries on the metadata and contents of files in the sites' drop folders."""
