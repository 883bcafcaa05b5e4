"""Column expressions for parsing and cleaning raw text. All run in the JVM and return null on invalid input."""
