"""Batch stamps: batch id, batch date and the processing instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.timefmt import batch_id, iso_date


def stamp_batch(df: DataFrame, batch_col: str = "batch_ts", processed_at: Column | None = None,
                replace_batch_date: bool = True) -> DataFrame:
    """Adds ``batch_id`` (yyyyMMdd_HHmmss), the run's ``batch_date`` and ``spark_processed_at``.

    With ``replace_batch_date`` the ISO date of the batch time replaces any
    stored batch_date; otherwise a stored one is kept and only nulls are
    filled. The processing instant is one value for the whole run unless a
    column is given.
    """
    run_date = iso_date(F.col(batch_col))
    date = run_date if replace_batch_date or "batch_date" not in df.columns \
        else F.coalesce(F.col("batch_date"), run_date)
    return df.withColumns({
        "batch_id": batch_id(F.col(batch_col)),
        "batch_date": date,
        "spark_processed_at": processed_at if processed_at is not None else F.current_timestamp(),
    })
