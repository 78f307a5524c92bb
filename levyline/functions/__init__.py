"""Column expressions. Each takes column names or SQL text and returns a ``Column``."""
