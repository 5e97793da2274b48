"""Structured Streaming jobs on the live feed."""
