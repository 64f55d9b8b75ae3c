"""Table operators: lookups, aggregation, allocation, consolidation, quality."""
