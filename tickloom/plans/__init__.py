"""Multi-step jobs that modify stored data. Each is safe to rerun after a failure."""
