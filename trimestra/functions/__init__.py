"""Column expressions for parsing, validation, periods and report formatting."""
