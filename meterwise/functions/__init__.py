"""Column expressions shared by the loaders and the queries (no Python UDFs)."""
