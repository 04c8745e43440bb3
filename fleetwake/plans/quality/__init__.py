"""Data quality audits for topics, clocks and sensors."""
