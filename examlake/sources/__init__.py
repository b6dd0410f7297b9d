"""Typed readers and writers for the assessment tables and their file formats."""
