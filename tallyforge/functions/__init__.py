"""Column expressions that run in the JVM and return null instead of raising on invalid input."""
