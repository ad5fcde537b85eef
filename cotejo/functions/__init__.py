"""Column expressions for parsing payload cells, splitting delimited text and exact monetary arithmetic."""
