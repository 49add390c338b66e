"""Rate records: from fetched pages, per batch, and attached to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.html import extract_index_rate
from rentlens.functions.rates import index_with_fallback, is_reasonable, nominal_rate, rates_consistent, usury_rate
from rentlens.functions.timefmt import iso_date
from rentlens.operators.scalars import with_scalar_row
from rentlens.params import DEFAULT_RATES, DEFAULT_SCORING, RateRules


def with_index_rate(pages: DataFrame) -> DataFrame:
    """Adds ``index_rate`` read from each page's card table (null when unusable)."""
    return pages.withColumn("index_rate", extract_index_rate(F.col("html"), F.col("status")))


def derive_rate_record(df: DataFrame, index_col: str = "index_rate", date_col: str = "fetched_at",
                       rules: RateRules = DEFAULT_RATES) -> DataFrame:
    """Adds the rate record of an index: fallback, nominal rate, usury ceiling and consistency."""
    idx = F.col(index_col)
    return (
        df.withColumns({
            "used_fallback": ~is_reasonable(idx, rules),
            "taux_euribor_3m": index_with_fallback(idx, rules),
            "date_valeur": iso_date(F.col(date_col)),
        })
        .withColumn("taux_nominal_20ans", nominal_rate(F.col("taux_euribor_3m"), rules))
        .withColumn("taux_usure", usury_rate(F.col("taux_nominal_20ans"), rules))
        .withColumn("consistent", rates_consistent(F.col("taux_euribor_3m"), F.col("taux_nominal_20ans"),
                                                   F.col("taux_usure"), rules))
    )


def rates_from_pages(pages: DataFrame, rules: RateRules = DEFAULT_RATES) -> DataFrame:
    """One rate record per fetched page."""
    return derive_rate_record(with_index_rate(pages), rules=rules)


def check_rates(rates: DataFrame, on_error: str = "split"):
    """The consistency check that stops a batch.

    ``on_error="split"`` returns (consistent, inconsistent) frames;
    ``on_error="raise"`` returns the frame with a column that fails the query
    as soon as an inconsistent row is evaluated.
    """
    if on_error == "split":
        return rates.filter(F.col("consistent")), rates.filter(~F.col("consistent"))
    if on_error == "raise":
        return rates.withColumn(
            "consistent",
            F.when(F.col("consistent"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("inconsistent rates: index="), F.col("taux_euribor_3m").cast("string"),
                                       F.lit(", nominal="), F.col("taux_nominal_20ans").cast("string"),
                                       F.lit(", usury="), F.col("taux_usure").cast("string"))).cast("boolean")),
        )
    raise ValueError(f"unknown on_error {on_error!r}")


def batch_rate(batch_rates: DataFrame, default_rate: float = DEFAULT_SCORING.default_nominal_rate) -> DataFrame:
    """One row per batch_ts: the largest non-null nominal rate of its rate rows, else the default."""
    return batch_rates.groupBy("batch_ts").agg(
        F.coalesce(F.max("taux_nominal_20ans"), F.lit(default_rate)).alias("taux_nominal_20ans"),
        F.lit(True).alias("has_rate"),
    )


def attach_batch_rate(listings: DataFrame, batch_rates: DataFrame,
                      default_rate: float = DEFAULT_SCORING.default_nominal_rate) -> DataFrame:
    """Gives every listing the loan rate of its own batch (equi-join on batch_ts).

    The per-batch table has one row per hour, so it stays small; the planner
    broadcasts it by its size estimate. A batch without a rate row gets the default.
    """
    per_batch = batch_rate(batch_rates, default_rate)
    return (
        listings.join(per_batch, on="batch_ts", how="left")
        .withColumns({
            "taux_nominal_20ans": F.coalesce(F.col("taux_nominal_20ans"), F.lit(default_rate)),
            "has_rate": F.coalesce(F.col("has_rate"), F.lit(False)),
        })
    )


def attach_single_rate(listings: DataFrame, rate: DataFrame,
                       default_rate: float = DEFAULT_SCORING.default_nominal_rate) -> DataFrame:
    """Applies one rate record (a one-row frame) to every listing, broadcast."""
    attached = with_scalar_row(listings, rate.select("taux_nominal_20ans"))
    return attached.withColumn("taux_nominal_20ans", F.coalesce("taux_nominal_20ans", F.lit(default_rate)))
