"""Column expressions: exact measures, raw date parsing and row labels."""
