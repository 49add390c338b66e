"""Reading and writing: parquet tables, JSON Lines, staged batches, message logs, the warehouse."""
