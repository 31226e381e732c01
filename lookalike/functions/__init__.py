"""Column expressions for keys, dates, text and contact details. All of them run in the JVM."""
