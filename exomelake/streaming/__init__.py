"""streaming of exomelake."""
