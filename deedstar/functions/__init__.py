"""Column expressions: pure functions from Columns to Columns, evaluated in the JVM."""
