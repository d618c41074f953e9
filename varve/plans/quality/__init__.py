"""Data quality jobs: validation rules, quarantine and profiling."""
