"""Column expressions that are independent of the session time zone, plus a few executor-side array helpers."""
