"""Column expressions: hashing, parsing of dirty text, reproducible draws."""
