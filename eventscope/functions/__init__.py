"""Column-expression helpers shared by the operators (parsing, time handling)."""
