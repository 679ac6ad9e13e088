"""Reading stored tables and landed API responses."""
