"""The warehouse: source tables, the dimensional model with its tests, and revenue reports."""
