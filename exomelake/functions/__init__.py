"""functions of exomelake."""
