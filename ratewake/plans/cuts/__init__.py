"""Event study of price movements after rate cuts."""
