"""Jobs that load a single lakehouse layer or all three."""
