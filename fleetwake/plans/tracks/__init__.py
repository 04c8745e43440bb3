"""Validation, cleaning and summaries of rover tracks."""
