"""Column expressions. All use only Spark's built-in functions, so they run inside the JVM."""
