"""Whole jobs over a folder of parquet tables (``<folder>/<table>.parquet``).

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs
that write (loads, staging, streams) do so under a fresh folder of the
session's checkpoint root and return what they wrote, read back.
"""
