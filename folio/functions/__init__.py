"""Column expressions: per-row rules written as native Spark expressions, no Python UDFs."""
