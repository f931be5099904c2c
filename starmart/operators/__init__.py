"""DataFrame -> DataFrame operators: warehouse builders, queries and checks."""
