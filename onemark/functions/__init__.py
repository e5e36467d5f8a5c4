"""Column expressions for name keys, patterns, age ordering and temporal validity."""
