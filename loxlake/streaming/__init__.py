"""Structured Streaming jobs over the sensor message topics."""
