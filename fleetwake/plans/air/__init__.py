"""Spatial and temporal air quality analysis."""
