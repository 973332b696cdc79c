"""Data sources and sinks: file-based warehouses, databases and scratch storage."""
