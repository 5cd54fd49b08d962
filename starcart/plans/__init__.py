"""End-to-end jobs: the batch load, its equivalent as scheduler tasks, and their run records."""
