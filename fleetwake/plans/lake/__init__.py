"""Query and maintenance jobs for the historical data lake."""
