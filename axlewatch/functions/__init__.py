"""Column expressions and window specifications shared by the operators."""
