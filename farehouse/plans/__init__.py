"""End-to-end pipelines: table dependencies and storage locations."""
