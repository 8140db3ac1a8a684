"""Column expressions for date strings, monetary amounts, CSV parsing and sorted array lookups."""
