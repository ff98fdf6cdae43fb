"""Ingestion and validation of downloaded price and rate files."""
