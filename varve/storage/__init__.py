"""Tables stored as atomically committed Parquet directories."""
