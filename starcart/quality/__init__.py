"""Data quality checks and profiling for the order feed and the stored star schema."""
