"""Checks that the warehouse is complete, reproducible and free of raw rider keys."""
