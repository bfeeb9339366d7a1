"""Column expressions for parsing, cleaning, dates and measures. All run natively in the JVM."""
