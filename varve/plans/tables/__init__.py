"""Table creation, write and maintenance jobs."""
