"""Column expressions and skew-safe join and window building blocks."""
