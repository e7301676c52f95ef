"""Column expressions for money, dates, text and validation of staged values."""
