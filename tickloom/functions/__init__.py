"""Column expressions for times, prices and bars. All of them run inside the JVM."""
