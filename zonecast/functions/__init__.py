"""Column expressions for timestamps, JSON and CSV text. All of them run inside the JVM."""
