"""Jobs that upsert observations into the clean table."""
