"""Data sources and sinks: record files, topics, stored tables and scratch storage."""
