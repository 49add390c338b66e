"""Rate jobs: the index from fetched pages, rate records, and the rate of each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.rates import attach_batch_rate as attach_rate
from rentlens.operators.rates import rates_from_pages, with_index_rate
from rentlens.session import materialize, run_folder
from rentlens.sources import warehouse
from rentlens.sources.tables import read_table
from rentlens.sources.versions import VersionedTables


def extract_index_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-month interbank rate read from each page, or null."""
    pages = read_table(spark, tables_dir, "rate_snapshots").select("page_id", "status", "html")
    return with_index_rate(pages).select("page_id", "index_rate")


def rate_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rate record with fallback use and the consistency check."""
    pages = read_table(spark, tables_dir, "rate_snapshots")
    return rates_from_pages(pages).select(
        "page_id", "date_valeur", "taux_euribor_3m", "taux_nominal_20ans", "taux_usure", "used_fallback",
        "consistent")


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's rate table after filling it from all fetched pages; inconsistent records are set aside."""
    tables = VersionedTables(spark, run_folder(spark, "rate_history"))
    warehouse.fill_rate_history(tables, materialize(rates_from_pages(read_table(spark, tables_dir, "rate_snapshots")).drop("html")))
    return tables.read("ref_taux")


def attach_batch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with the loan rate of its own batch."""
    feed = read_table(spark, tables_dir, "listing_feed").select("seq", "batch_ts")
    rates = read_table(spark, tables_dir, "batch_rates")
    return attach_rate(feed, rates).select("seq", "batch_ts", "taux_nominal_20ans", "has_rate")


# Reference SQL (DuckDB) stating what the batch-rate job returns.

BATCH_RATE_SQL = """
SELECT l.seq, l.batch_ts, coalesce(r.rate, 4.5) AS taux_nominal_20ans, r.batch_ts IS NOT NULL AS has_rate
FROM listing_feed l
LEFT JOIN (SELECT batch_ts, max(taux_nominal_20ans) AS rate FROM batch_rates GROUP BY batch_ts) r
  ON l.batch_ts = r.batch_ts
"""
