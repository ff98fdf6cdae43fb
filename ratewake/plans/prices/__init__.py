"""Daily bars and metrics derived only from price data."""
