"""Readers and writers for landed extracts, population files, persisted tables and CSV exports."""
