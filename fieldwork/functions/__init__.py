"""Column expressions: everything here runs inside Spark's generated code, no Python per row."""
