"""Column expressions for dates, money, CSV and JSON text. All of them run inside the JVM."""
