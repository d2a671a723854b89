"""Column expressions: time, text and JSON parsing, price arithmetic, split factors and option pricing."""
