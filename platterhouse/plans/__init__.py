"""Warehouse models: staging, daily summaries and the daily report."""
