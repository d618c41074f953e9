"""Readers and writers for Parquet exports, JSON listings and CSV landing files."""
