"""Data sources and sinks: folders, CSV files and databases."""
