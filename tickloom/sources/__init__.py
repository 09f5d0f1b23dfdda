"""Data sources: Parquet tables, the quote provider and storage buckets."""
