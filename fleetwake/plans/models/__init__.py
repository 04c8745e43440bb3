"""Models trained on lake data."""
