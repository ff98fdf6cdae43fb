"""Table-agnostic DataFrame operators that process any number of series at once."""
