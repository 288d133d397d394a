"""Column expressions used by the operators: parsing, text, sentiment, geo."""
