"""Attaching the values of a one-row frame (a scalar record) to every row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the first row of ``one_row`` (nulls if it is empty).

    The one-row side is broadcast, so ``df`` is never shuffled; a left
    equi-join on a constant key keeps every row of ``df`` even when no
    record exists yet.
    """
    key = "_scalar_key"
    record = F.broadcast(one_row.limit(1).withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(record, on=key, how="left").drop(key)
