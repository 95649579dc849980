"""Column expressions for parsing raw values and deriving names."""
