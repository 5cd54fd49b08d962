"""Data sinks: the output directory, its tables, and the warehouse."""
