"""operators of entiflow."""
