"""Column expressions: each function builds a native Spark expression without triggering a job."""
