"""Silver layer: typed, validated, conformed and pseudonymized tables."""
