"""Column expressions and SQL functions: label rules, CSV field decoding, exact arithmetic."""
