"""Column expressions. All are built from Spark functions, so they run inside the JVM."""
