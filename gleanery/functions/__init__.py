"""Column expressions for numbers, timestamps, JSON documents and geometry."""
