"""DataFrame transformations that are safe on large and skewed input."""
