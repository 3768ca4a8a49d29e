"""streaming of entiflow."""
