"""Column expressions and reusable plan fragments shared by the operators."""
