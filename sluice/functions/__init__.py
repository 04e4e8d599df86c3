"""Column expressions. Every function returns a native Spark ``Column``; none runs Python per row."""
