"""Column expressions for money, dates and raw text. All of them run inside the JVM."""
