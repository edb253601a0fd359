"""Column-level functions: the type grammar, cell cleaning and geometry parsing."""
