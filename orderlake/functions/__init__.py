"""Column expressions for type conversion, timestamp handling and CSV parsing."""
