"""Column expressions and small statistical helpers shared by the operators."""
