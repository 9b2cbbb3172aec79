"""Column-level functions: metrics, keys, scores and display text."""
