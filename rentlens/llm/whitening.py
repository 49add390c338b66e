"""Whitened embeddings: projections on the leading components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm.spectrum import leading_eigenvectors
from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Entries are put on a grid of whole numbers, ``floor(STEPS * entry) + ORIGIN``, so that sums are exact.
STEPS, ORIGIN = 64, 1_000_000
#: Larger grid values are held at this bound, to stay within exact doubles.
BOUND = 2.0**52


def on_grid(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, x): the vectors on the grid, without those that are null or have a null or non-finite entry."""
    broken = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    place = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(BOUND)), F.lit(-BOUND))) + ORIGIN
    kept = rows.filter(F.col(vector).isNotNull() & ~F.exists(vector, broken))
    return kept.select(F.col(key).alias("vec_id"), F.transform(vector, place).alias("x"))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per vector and component: its whitened value, and figures of the fit.

    The components are fitted on every distinct grid vector once. ``deviation``
    is the exact squared distance of ``n`` times the vector from the sum of all
    fitted ones. ``identity_error`` is measured on the fitted vectors after
    whitening. Vectors that are null or have a null or non-finite entry are
    dropped, as are those of another length than most (on a tie, the longest
    count). Repeated rows are repeated in the result. There are fewer components
    when the vectors span fewer dimensions, and no rows when all are equal.
    """
    spark = rows.sparkSession
    grid = on_grid(rows, key, vector)
    fit = materialize(grid.select("x").distinct())
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                      "explained double, identity_error double")
    if lengths is None or lengths["size"] == 0:
        return empty
    size, n = lengths["size"], lengths["count"]
    fit, grid = fit.filter(F.size("x") == size), grid.filter(F.size("x") == size)
    entries = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
    sums = [int(r.total) for r in entries.orderBy("pos").collect()]
    covariance = _covariance(fit, sums, n, np.eye(size))
    values, vectors = leading_eigenvectors(covariance, components)
    if not len(values):
        return empty
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(_covariance(fit, sums, n, scaled) - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    projected = grid.mapInArrow(_projector(sums, n, scaled), f"vec_id {dict(grid.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table on its 16 leading components; a deviation beyond 64 bits is null."""
    table = whiten(read_table(spark, tables_dir, "embeddings"))
    return table.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """x minus the mean: whole parts are subtracted first, which is exact."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def _covariance(fit: DataFrame, sums: list[int], n: int, directions: np.ndarray) -> np.ndarray:
    """Covariance of the fitted vectors along ``directions``; tasks send one small matrix each, summed row by row."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                along = _centred(_vectors(batch.column(0)), sums, n) @ directions
                total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "part"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": parts["line"][:1], "total": [np.sum(np.stack(parts["part"].to_list()), axis=0)]})

    lines = fit.mapInArrow(moments, "line int, part array<double>").groupBy("line").applyInPandas(add, "line int, total array<double>")
    return np.array([r.total for r in sorted(lines.collect(), key=lambda r: r.line)]) / n


def _projector(sums: list[int], n: int, directions: np.ndarray):
    whole, left = [s // n for s in sums], [s % n for s in sums]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _vectors(batch.column(1))
            apart = x - np.array(whole, np.int64)
            if (float(np.abs(apart).max()) + 1) ** 2 * n**2 * x.shape[1] >= 2.0**62:
                apart = apart.astype(object)
            deviation = ((apart * n - np.array(left, apart.dtype)) ** 2).sum(1)
            fits = [int(d) if int(d) < 10**38 else None for d in deviation]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(fits, pa.decimal128(38, 0)),
                pa.array(list(_centred(x, sums, n) @ directions), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    return project
