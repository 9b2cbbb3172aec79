"""Table-level operators: windows, lookups, aggregates, matching, inventory and health."""
