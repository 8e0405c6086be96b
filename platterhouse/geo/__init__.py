"""Geospatial analysis of outlets: neighbours, trade areas, duplicate detection and weather imputation."""
