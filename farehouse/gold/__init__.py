"""Gold layer: the star schema and dashboard aggregates."""
