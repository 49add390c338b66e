"""Quality gate, batch stamps and per-batch input checks over the listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.quality import enforce_batch_inputs, flag_quality, is_priced, quality_counts, split_by_quality
from rentlens.operators.reports import market_trends
from rentlens.operators.risks import has_risk_row
from rentlens.operators.stamps import stamp_batch
from rentlens.session import run_folder
from rentlens.sources import warehouse
from rentlens.sources.tables import read_table


def listing_quality_gate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each listing with ``is_valid``: 10 < surface <= 500 and 0 < price <= 5,000,000 (nulls fail).

    The feed is read once and written whole under ``folder`` (by default a new
    one): ``listings/is_valid=true`` goes on to scoring, ``is_valid=false`` is
    the quarantine with the broken rule, and ``counts`` holds both per batch.
    """
    folder = folder or run_folder(spark, "listing_quality_gate")
    flag_quality(read_table(spark, tables_dir, "listing_feed")).write.partitionBy("is_valid").parquet(f"{folder}/listings")
    gated = spark.read.parquet(f"{folder}/listings").withColumn("is_valid", F.col("is_valid").cast("boolean"))
    quality_counts(gated, by=["batch_ts"]).write.parquet(f"{folder}/counts")
    return gated.select("seq", "is_valid")


def rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: listings refused by the gate, with the rule they broke."""
    feed = read_table(spark, tables_dir, "listing_feed").select("seq", "id", "code_insee", "surface", "price")
    _, rejected = split_by_quality(feed)
    return rejected.select("seq", "id", "code_insee", "surface", "price", "reason")


def listing_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: raw, valid and rejected listing counts."""
    feed = read_table(spark, tables_dir, "listing_feed")
    return quality_counts(feed, by=["batch_ts"]).select("batch_ts", "n_raw", "n_valid", "n_rejected")


def market_trends_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of agg_market_trends: mean price per m² and count per city and day of valid listings."""
    feed = read_table(spark, tables_dir, "listing_feed")
    return market_trends(feed).select("ville", "date_jour", "prix_m2_moyen", "nb_annonces")


def risk_coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: listings, and those whose commune has no risk row, before any price filter."""
    feed = read_table(spark, tables_dir, "listing_feed").select("batch_ts", "code_insee")
    risks = read_table(spark, tables_dir, "commune_risks")
    flagged = has_risk_row(feed, risks)
    return flagged.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(~F.col("has_risk")).alias("n_without_risk"),
    )


def require_batch_inputs(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per batch: whether a strict scoring run may go ahead (listings, a rate, a non-empty result).

    With ``strict``, the first batch that may not raises ``MissingBatchInputs``.
    """
    feed = read_table(spark, tables_dir, "listing_feed")
    rates = read_table(spark, tables_dir, "batch_rates")
    per_batch = feed.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(is_priced(F.col("price"))).alias("n_enriched"),
    )
    rated = rates.select("batch_ts").distinct().withColumn("has_rate", F.lit(True))
    checked = (
        per_batch.join(rated, on="batch_ts", how="full")
        .select(
            "batch_ts",
            F.coalesce(F.col("n_listings"), F.lit(0)).alias("n_listings"),
            F.coalesce(F.col("has_rate"), F.lit(False)).alias("has_rate"),
            F.coalesce(F.col("n_enriched"), F.lit(0)).alias("n_enriched"),
        )
        .withColumn("ok", (F.col("n_listings") > 0) & F.col("has_rate") & (F.col("n_enriched") > 0))
    )
    return enforce_batch_inputs(checked) if strict else checked


def stamp_batch_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing stamped with batch id, the run's batch date and one processing instant."""
    feed = read_table(spark, tables_dir, "listing_feed").select("seq", "batch_ts", "batch_date")
    return stamp_batch(feed, replace_batch_date=True).select("seq", "batch_id", "batch_date", "spark_processed_at")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs above return.

GATE_FLAGS_SQL = """
SELECT *,
       coalesce(CAST(surface AS DOUBLE), 0) > 10 AND coalesce(CAST(surface AS DOUBLE), 0) <= 500 AS surface_ok,
       isnan(coalesce(price, 0)) OR (coalesce(price, 0) > 0 AND coalesce(price, 0) <= 5000000) AS price_ok
FROM listing_feed
"""

QUALITY_GATE_SQL = f"""
SELECT seq, surface_ok AND price_ok AS is_valid FROM ({GATE_FLAGS_SQL})
"""

REJECTED_LISTINGS_SQL = f"""
SELECT seq, id, code_insee, surface, price,
       CASE WHEN NOT surface_ok AND NOT price_ok THEN 'both' WHEN NOT surface_ok THEN 'surface' ELSE 'price' END
         AS reason
FROM ({GATE_FLAGS_SQL})
WHERE NOT (surface_ok AND price_ok)
"""

QUALITY_COUNTS_SQL = f"""
SELECT batch_ts, count(*) AS n_raw, count(*) FILTER (WHERE surface_ok AND price_ok) AS n_valid,
       count(*) FILTER (WHERE NOT (surface_ok AND price_ok)) AS n_rejected
FROM ({GATE_FLAGS_SQL})
GROUP BY batch_ts
"""

MARKET_TRENDS_SQL = f"""
SELECT ville, CAST(try_strptime(batch_date, '%Y-%m-%d') AS DATE) AS date_jour,
       avg(price / surface) AS prix_m2_moyen, CAST(count(*) AS INTEGER) AS nb_annonces
FROM ({GATE_FLAGS_SQL})
WHERE surface_ok AND price_ok AND ville IS NOT NULL AND try_strptime(batch_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

RISK_COVERAGE_SQL = """
SELECT l.batch_ts, count(*) AS n_listings, count(*) FILTER (WHERE r.code_insee IS NULL) AS n_without_risk
FROM listing_feed l
LEFT JOIN (SELECT DISTINCT code_insee FROM commune_risks WHERE length(code_insee) > 0) r
  ON l.code_insee = r.code_insee
GROUP BY l.batch_ts
"""

BATCH_INPUTS_SQL = """
WITH l AS (
  SELECT batch_ts, count(*) AS n_listings,
         count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0) AS n_enriched
  FROM listing_feed GROUP BY batch_ts),
r AS (SELECT DISTINCT batch_ts FROM batch_rates)
SELECT coalesce(l.batch_ts, r.batch_ts) AS batch_ts, coalesce(l.n_listings, 0) AS n_listings,
       r.batch_ts IS NOT NULL AS has_rate, coalesce(l.n_enriched, 0) AS n_enriched,
       coalesce(l.n_listings, 0) > 0 AND r.batch_ts IS NOT NULL AND coalesce(l.n_enriched, 0) > 0 AS ok
FROM l FULL OUTER JOIN r ON l.batch_ts = r.batch_ts
"""


def market_trends_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill agg_market_trends in a fresh warehouse and return the table as stored."""
    target = run_folder(spark, "market_trends_load")
    warehouse.create_if_absent(spark, target)
    trends = market_trends(read_table(spark, tables_dir, "listing_feed"))
    warehouse.write_market_trends(spark, target, trends)
    return warehouse.read_table(spark, target, "agg_market_trends")
