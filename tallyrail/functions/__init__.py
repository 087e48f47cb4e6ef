"""Column expressions for money, text, time, ids and JSON. All of them run inside the JVM."""
