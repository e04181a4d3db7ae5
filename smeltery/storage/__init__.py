"""Low-level access to storage: small files, shared scratch tables and relational databases."""
