"""Batch jobs that produce reports or persisted tables."""
