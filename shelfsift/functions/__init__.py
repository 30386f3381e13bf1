"""Column expressions: each takes columns and returns a column, and all run inside the JVM."""
