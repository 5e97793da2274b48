"""Batch jobs that build features, labels, models, signals and reports from ticks."""
