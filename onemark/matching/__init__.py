"""Entity resolution for duplicate records of a mark that exact name matching misses."""
