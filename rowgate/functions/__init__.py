"""Column expressions: quality rules and value parsers, all JVM-side."""
