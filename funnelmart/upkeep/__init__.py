"""Full rebuilds and incremental updates of the materialized marts."""
