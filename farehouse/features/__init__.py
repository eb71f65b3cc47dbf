"""Per-person travel features and the models trained on them."""
