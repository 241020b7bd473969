"""Storage for results: warehouse tables, shared scratch space and relational databases."""
