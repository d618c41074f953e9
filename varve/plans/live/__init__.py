"""Jobs that maintain live tables with streaming queries."""
