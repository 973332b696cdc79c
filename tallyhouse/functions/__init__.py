"""Column expressions that use only built-in Spark functions, so all rows are processed in the JVM."""
