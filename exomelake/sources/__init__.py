"""sources of exomelake."""
