"""plans of entiflow."""
