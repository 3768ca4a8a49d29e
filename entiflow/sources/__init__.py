"""sources of entiflow."""
