"""Bronze layer: every source line stored as text with lineage metadata."""
