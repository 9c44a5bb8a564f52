"""Batch jobs that modify stored data: loads, ingestion, merges, exports and maintenance."""
