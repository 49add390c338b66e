"""Jobs that write files: staged batches and the scored JSON Lines output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.scoring_jobs import ENRICHED_COLUMNS, scored_listings
from rentlens.session import run_folder
from rentlens.sources import jsonl, staging
from rentlens.sources.tables import read_table

log = logging.getLogger(__name__)


def stage_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every batch of the feed under its batch id; one row of counts per staged batch."""
    root = run_folder(spark, "staged_batches")
    listings = read_table(spark, tables_dir, "listing_feed")
    return staging.stage_batches(listings, read_table(spark, tables_dir, "commune_risks"),
                                 read_table(spark, tables_dir, "batch_rates"), listings.select("batch_ts"), root)


def score_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every batch of the feed, score each from its own files and read the scored files back."""
    run = run_folder(spark, "scored_batches")
    listings = read_table(spark, tables_dir, "listing_feed")
    staging.stage_batches(listings, read_table(spark, tables_dir, "commune_risks"),
                          read_table(spark, tables_dir, "batch_rates"), listings.select("batch_ts"), f"{run}/staged")
    counts = staging.score_staged(spark, f"{run}/staged", f"{run}/scored").get()
    log.info("scored staged batches: %(n_input)d listings in, %(n_output)d rows out", counts)
    return staging.read_scored(spark, f"{run}/scored")


def write_enriched_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scored listings as JSON Lines (replacing earlier output) and read them back."""
    out = run_folder(spark, "enriched_json")
    jsonl.write_enriched(scored_listings(spark, tables_dir).select(*ENRICHED_COLUMNS), out)
    return jsonl.read_enriched(spark, out)
