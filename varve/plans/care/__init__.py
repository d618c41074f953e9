"""Lakehouse maintenance jobs."""
