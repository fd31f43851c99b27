"""Column expressions for text cleaning, label normalization and arithmetic. All of them run inside the JVM."""
