"""Column expressions for dates, numbers, formatting, CSV parsing, rate rules and distributions."""
