"""functions of entiflow."""
