"""Column expressions. All use only Spark built-in functions, so they run inside the JVM."""
