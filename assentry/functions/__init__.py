"""Column expressions for consent tokens, JSON parsing, timestamps and arithmetic."""
