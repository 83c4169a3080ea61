"""plans of exomelake."""
