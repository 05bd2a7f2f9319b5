"""DataFrame → DataFrame operators: contracts, loads, star schema, analytics."""
