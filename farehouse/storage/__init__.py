"""Storage for the jobs' tables and intermediate results."""
