"""Reports for the dashboard and for analysts."""
