"""Column expressions for the text formats used in claims, lists and the store."""
