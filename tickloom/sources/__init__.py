"""Batch ingestion jobs for instruments and ticks, and the store they write to."""
