"""Structured Streaming jobs over sales, deliveries and forecast requests."""
