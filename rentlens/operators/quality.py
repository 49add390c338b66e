"""The listing quality gate and the pipeline's reconciliation counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.params import DEFAULT_QUALITY, QualityRules


def surface_ok(surface: Column, rules: QualityRules = DEFAULT_QUALITY) -> Column:
    """10 < surface <= 500, a null surface counting as 0."""
    s = F.coalesce(surface.cast("double"), F.lit(0.0))
    return (s > F.lit(rules.min_surface)) & (s <= F.lit(rules.max_surface))


def price_ok(price: Column, rules: QualityRules = DEFAULT_QUALITY) -> Column:
    """0 < price <= 5,000,000, a null price counting as 0; a NaN price breaks neither bound."""
    p = F.coalesce(price, F.lit(0.0))
    return F.isnan(p) | ((p > F.lit(rules.min_price)) & (p <= F.lit(rules.max_price)))


def is_valid_listing(surface: Column, price: Column, rules: QualityRules = DEFAULT_QUALITY) -> Column:
    return surface_ok(surface, rules) & price_ok(price, rules)


def rejection_reason(surface: Column, price: Column, rules: QualityRules = DEFAULT_QUALITY) -> Column:
    """surface, price or both; null for a valid listing."""
    s, p = surface_ok(surface, rules), price_ok(price, rules)
    return F.when(~s & ~p, "both").when(~s, "surface").when(~p, "price")


def flag_quality(listings: DataFrame, rules: QualityRules = DEFAULT_QUALITY) -> DataFrame:
    """Adds ``is_valid`` and ``reason`` to each listing."""
    return listings.withColumns({
        "is_valid": is_valid_listing(F.col("surface"), F.col("price"), rules),
        "reason": rejection_reason(F.col("surface"), F.col("price"), rules),
    })


def split_by_quality(listings: DataFrame, rules: QualityRules = DEFAULT_QUALITY) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid rows go on to staging, rejected rows to quarantine with their reason."""
    flagged = flag_quality(listings, rules)
    valid = flagged.filter(F.col("is_valid")).drop("is_valid", "reason")
    rejected = flagged.filter(~F.col("is_valid")).drop("is_valid")
    return valid, rejected


def quality_counts(listings: DataFrame, by: list[str] | None = None, rules: QualityRules = DEFAULT_QUALITY) -> DataFrame:
    """Raw, valid and rejected counts, overall or per group; partial aggregation keeps skew harmless."""
    ok = is_valid_listing(F.col("surface"), F.col("price"), rules)
    aggs = [
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(ok).alias("n_valid"),
    ]
    grouped = listings.groupBy(*by).agg(*aggs) if by else listings.agg(*aggs)
    return grouped.withColumn("n_rejected", F.col("n_raw") - F.col("n_valid"))


def is_priced(price: Column) -> Column:
    """The scoring job's own filter: price not null, not NaN and above 0."""
    return F.coalesce(price.isNotNull() & ~F.isnan(price) & (price > 0), F.lit(False))


def keep_priced(df: DataFrame) -> DataFrame:
    """Priced rows only, by plain comparisons that the parquet scan takes over."""
    return df.filter((F.col("price") > 0) & ~F.isnan("price"))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


class MissingBatchInputs(ValueError):
    """A strict scoring run met a batch without listings, without a rate, or with nothing to score."""


def enforce_batch_inputs(per_batch: DataFrame, strict: bool = True) -> DataFrame:
    """The batches that may be scored, from a frame of (batch_ts, ..., ok).

    Strict: raise on the earliest batch that is not ok (one bounded action
    that fetches a single row). Lenient: those batches are simply left out.
    """
    if strict:
        first_bad = per_batch.filter(~F.col("ok")).orderBy("batch_ts").limit(1).collect()
        if first_bad:
            raise MissingBatchInputs(f"batch {first_bad[0]['batch_ts']} lacks inputs: {first_bad[0].asDict()}")
    return per_batch.filter(F.col("ok"))
