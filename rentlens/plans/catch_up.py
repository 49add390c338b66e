"""Scoring only the batches that are new or have changed since the last run.

A ledger records every finished batch with a digest of its input rows. Each run
writes the scores of its batches aside and puts them in force together with the
ledger, so a batch counts as finished only with its scores, and the batches
that haven't changed are neither read again nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.enrich import enrich
from rentlens.operators.quality import is_priced
from rentlens.operators.rates import attach_batch_rate
from rentlens.session import materialize
from rentlens.sources.versions import VersionedTables

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_ts", T.TimestampNTZType()), T.StructField("last_run", T.IntegerType()), T.StructField("n_runs", T.IntegerType()),
    T.StructField("n_listings", T.LongType()), T.StructField("n_scored", T.LongType()), T.StructField("taux_nominal_20ans", T.DoubleType()),
    T.StructField("listings_digest", T.DecimalType(38, 0)), T.StructField("rates_digest", T.DecimalType(38, 0)),
])


def catch_up(tables: VersionedTables, listings: DataFrame, risks: DataFrame, batch_rates: DataFrame) -> int:
    """Score every batch of ``listings`` that was never scored, or whose listing or rate rows differ from those of its last scoring.

    Returns the number of batches scored. Their scores replace earlier ones in
    ``scored_batches``; all others keep theirs.
    """
    digest = lambda rows: F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).cast("decimal(38,0)")
    inputs = listings.groupBy("batch_ts").agg(F.count(F.lit(1)).alias("n_listings"), F.count_if(is_priced(F.col("price"))).alias("n_scored"),
                                              digest(listings).alias("listings_digest"))
    rates = batch_rates.groupBy("batch_ts").agg(digest(batch_rates).alias("rates_digest"))
    known = tables.read("ledger", LEDGER_SCHEMA)
    before = known.select("batch_ts", "n_runs", F.struct("listings_digest", "rates_digest").alias("scored_from"))
    found = inputs.join(rates, "batch_ts", "left").join(before, "batch_ts", "left")
    due = materialize(found.filter(~F.col("scored_from").eqNullSafe(F.struct("listings_digest", "rates_digest"))))
    n_due = due.count()
    if not n_due:
        return 0
    run = (known.agg(F.max("last_run")).first()[0] or 0) + 1
    scored = enrich(listings.join(due.select("batch_ts"), "batch_ts", "left_semi"), risks, batch_rates).withColumn("run", F.lit(run))
    finished = attach_batch_rate(due, batch_rates).withColumns({"last_run": F.lit(run), "n_runs": F.coalesce("n_runs", F.lit(0)) + 1})
    ledger = known.join(due.select("batch_ts"), "batch_ts", "left_anti").unionByName(finished.select(*LEDGER_SCHEMA.fieldNames()))
    tables.commit({**tables.addition("scores", scored), **tables.replacement("ledger", ledger)})
    return n_due


def scored_batches(tables: VersionedTables) -> DataFrame:
    """The scores in force: those that each batch's last run wrote."""
    last = tables.read("ledger").select("batch_ts", F.col("last_run").alias("run"))
    return tables.read("scores").join(last, ["batch_ts", "run"], "left_semi").drop("run")
