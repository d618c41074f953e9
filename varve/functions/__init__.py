"""Column expressions: text cleaning, strict parsing, UTC calendar arithmetic."""
