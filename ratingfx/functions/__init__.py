"""Column-level functions: time keys, rating levels and text splitting."""
