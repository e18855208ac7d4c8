"""Column expressions for UTC dates, exact integer arithmetic, tokenization and output messages."""
