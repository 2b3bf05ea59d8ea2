"""Column expressions that run entirely in the JVM. Parsers return null on invalid input instead of raising."""
