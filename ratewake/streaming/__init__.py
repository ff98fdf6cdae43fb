"""Streaming jobs that incrementally update stored tables.

Revisions can arrive a year late and must never be dropped, so a watermark cannot bound the state
store. Instead, the jobs keep their state in keyed Parquet tables and process only the subset
affected by each micro-batch.
"""
