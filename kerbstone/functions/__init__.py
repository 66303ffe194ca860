"""Column expressions for timestamps, strings and JSON. All of them run in the JVM."""
