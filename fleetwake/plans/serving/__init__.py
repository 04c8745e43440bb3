"""Serving layer for the dashboard: rover states, the fleet view, alert lists and map layers."""
