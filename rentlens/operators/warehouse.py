"""Loading scored listings into the fact table: candidates, failures, duplicates, counts.

A listing id is unique for ever: rows already in the fact table are never
updated, and inside one load the first arrival of an id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.ids import is_uuid, normalize_uuid

REQUIRED_SOURCE_FIELDS = ["id", "code_insee", "price", "loyer_estime", "rentabilite_brute", "cashflow",
                          "score_investissement"]
MAX_CODE_LENGTH = 10


def load_failure(row_id: Column, code: Column, required: list[Column]) -> Column:
    """First rule a candidate breaks: missing, bad_id or code_too_long; null when loadable."""
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    return (
        F.when(missing, "missing")
        .when(~is_uuid(row_id), "bad_id")
        .when(F.length(code) > MAX_CODE_LENGTH, "code_too_long")
    )


def flag_loadable(enriched: DataFrame) -> DataFrame:
    """Adds ``listing_id`` (normalised UUID) and ``failure`` to scored listings."""
    return enriched.withColumns({
        "listing_id": normalize_uuid(F.col("id")),
        "failure": load_failure(F.col("id"), F.col("code_insee"), [F.col(c) for c in REQUIRED_SOURCE_FIELDS]),
    })


def split_loadable(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, failed): failed rows keep their failure for the quarantine."""
    flagged = flag_loadable(enriched)
    return flagged.filter(F.col("failure").isNull()), flagged.filter(F.col("failure").isNotNull())


def to_fact_rows(df: DataFrame, created_col: str = "batch_ts") -> DataFrame:
    """Fact-table columns of loadable candidates; ``date_creation`` is the batch time."""
    return df.select(
        F.col("listing_id"),
        F.col("code_insee"),
        F.lit(None).cast("string").alias("property_id"),
        F.col("price").alias("prix_acquisition"),
        F.col("loyer_estime"),
        F.col("rentabilite_brute"),
        F.col("cashflow"),
        F.col("score_investissement"),
        F.col(created_col).cast("timestamp_ntz").alias("date_creation"),
        F.lit(None).cast("string").alias("metadata"),
    )


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` — a partial-then-final aggregation."""
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])
    )


def existing_keys_among(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """The existing keys that also occur in ``incoming`` (semi-join reduction).

    Only the key columns of the existing table are scanned. When the incoming
    keys are small the semi join is planned as a broadcast and the existing
    table is never shuffled; otherwise both sides are hash-partitioned on the
    key once, and the later anti join reuses that partitioning.
    """
    return existing.select(*keys).join(incoming.select(*keys).distinct(), on=keys, how="left_semi")


def insert_if_absent(incoming: DataFrame, existing: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``incoming`` to append: the first per key by ``order``, minus keys already present."""
    first = first_per_key(incoming, keys, order)
    present = existing_keys_among(existing, first, keys)
    return first.join(present, on=keys, how="left_anti")


def classify_candidates(flagged: DataFrame, existing: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``status`` to each candidate: failed, duplicate or inserted.

    A loadable candidate is a duplicate when its listing id is already in the
    fact table or another loadable candidate with that id comes first by
    ``order``. Failed rows (often with a null id) never enter a join, so they
    cannot pile up in one shuffle partition.
    """
    failed = flagged.filter(F.col("failure").isNotNull()).withColumn("status", F.lit("failed"))
    loadable = flagged.filter(F.col("failure").isNull())
    winners = first_per_key(loadable.select("listing_id", *order), ["listing_id"], order)
    present = existing_keys_among(existing, winners, ["listing_id"])
    fresh = winners.join(present, on="listing_id", how="left_anti").select(
        "listing_id", *[F.col(c).alias(f"_win_{c}") for c in order])
    is_winner = F.lit(True)
    for c in order:
        is_winner = is_winner & (F.col(c) == F.col(f"_win_{c}"))
    judged = (
        loadable.join(fresh, on="listing_id", how="left")
        .withColumn("status", F.when(F.coalesce(is_winner, F.lit(False)), "inserted").otherwise("duplicate"))
        .drop(*[f"_win_{c}" for c in order])
    )
    return failed.unionByName(judged)


def load_counts(classified: DataFrame, by: list[str] | None = None) -> DataFrame:
    """total_in, inserted, failed and duplicates of classified candidates."""
    aggs = [
        F.count(F.lit(1)).alias("total_in"),
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "duplicate").alias("duplicates"),
    ]
    return classified.groupBy(*by).agg(*aggs) if by else classified.agg(*aggs)
