"""Column-level building blocks: text folding, CSV cells, amounts, years, hashes."""
