"""operators of exomelake."""
