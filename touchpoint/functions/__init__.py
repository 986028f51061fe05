"""Column expressions for labels, timestamps, numbers, JSON and CSV. All run inside the JVM."""
