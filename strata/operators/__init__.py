"""Generic table operators: keyed dedup, upsert, quality checks, profiles, sketches, catalog."""
