"""Column expressions: tokenizers, the text cleaner and feed message fields."""
