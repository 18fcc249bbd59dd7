"""Column expressions for text, account labels, money and chart labels."""
