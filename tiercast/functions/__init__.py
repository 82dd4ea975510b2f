"""Column expressions. They only use built-in Spark functions, so they run in the JVM."""
