"""Column expressions and other helpers shared by the operators."""
