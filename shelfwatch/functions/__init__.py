"""Column-level functions: cleaning rules, hashed keys and calendar helpers."""
