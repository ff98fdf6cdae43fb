"""Datasets for the dashboard's overview cards and charts."""
