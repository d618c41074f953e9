"""Reports over posts, post observations and change feeds. Each takes DataFrames and returns a DataFrame."""
