"""Readers and writers for input tables, delivered files, reports and persisted tables."""
