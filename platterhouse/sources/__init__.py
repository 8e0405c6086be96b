"""Readers for raw tables, CSV exports and weather API responses."""
