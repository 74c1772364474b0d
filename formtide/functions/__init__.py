"""Rules for scalar values. Column expressions use only Spark's built-in functions."""
