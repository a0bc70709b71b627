"""Core transformations from raw rows to cohort series. These perform no storage I/O."""
