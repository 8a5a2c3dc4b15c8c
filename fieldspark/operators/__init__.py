"""Generic relational operators: latest row per key, interval merging and next-event lookups."""
