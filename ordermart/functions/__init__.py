"""Column expressions for text, dates and money, using only Spark built-in functions."""
