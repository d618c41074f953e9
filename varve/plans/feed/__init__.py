"""Jobs that read, validate and maintain a change feed."""
