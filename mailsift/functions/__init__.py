"""Column expressions: text handling, hashing and sparse vector arithmetic."""
