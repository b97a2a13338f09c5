"""Column expressions and join helpers shared by the operators (all built-in Spark)."""
