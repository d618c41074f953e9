"""Ingestion jobs for fetched listings and archived CSV files."""
