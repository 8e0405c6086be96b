"""Batch jobs that load, build, validate and merge warehouse tables."""
