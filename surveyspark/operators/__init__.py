"""Survey operators: DataFrames in, DataFrame out, every key scoped by ``tenant_id``."""
