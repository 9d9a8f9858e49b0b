"""Column expressions for flight record fields: numbers, codes, dates and text."""
