"""Data quality checks for delivered files, raw rows, and filter and cohort outputs."""
