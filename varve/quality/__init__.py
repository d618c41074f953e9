"""Declarative data quality rules, batch validation, and audits of accepted and rejected rows."""
