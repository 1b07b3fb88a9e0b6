"""Read inputs using their declared schemas and persist results."""
