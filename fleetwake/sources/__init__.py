"""Readers and writers for topics, JSON payloads, the data lake and tables maintained by streaming jobs."""
