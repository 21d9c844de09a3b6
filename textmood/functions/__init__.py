"""Column expressions for cleaning, tokenising and formatting text."""
