"""Column expressions for labels, dates, numbers and odds. All of them run inside the JVM."""
