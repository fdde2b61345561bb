"""Column functions: scalar helpers, semi-structured (variant) reads and SQL routines."""
