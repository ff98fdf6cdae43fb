"""Text corpus preprocessing for LLM training. No other part of the library depends on it."""
