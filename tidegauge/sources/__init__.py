"""Data sources: record types, message decoding, topics, files and tables."""
