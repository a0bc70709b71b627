"""Batch jobs that read landed data and keep the stored tables up to date."""
