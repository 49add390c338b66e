"""Estimating what listings would usually ask, so that cheap offers stand out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.prices import PriceModel, estimate_prices, learn_prices, price_errors
from rentlens.operators.quality import is_valid_listing
from rentlens.session import run_folder
from rentlens.sources.tables import read_table

LEARN_BEFORE = datetime(2026, 4, 1)


def estimate_listing_prices(spark: SparkSession, tables_dir: str, cutoff: datetime = LEARN_BEFORE, folder: str | None = None) -> DataFrame:
    """An estimated price for every listing that passes the quality gate.

    The model learns from batches before ``cutoff``. Under ``folder`` (by
    default a new one) it is saved as ``model``, to be loaded for new listings,
    and its median error on the later ones as ``errors``.
    """
    folder = folder or run_folder(spark, "estimate_listing_prices")
    feed = read_table(spark, tables_dir, "listing_feed").select("seq", "batch_ts", "code_insee", "surface", "nb_pieces", "dpe", "price")
    listings = feed.filter(is_valid_listing(F.col("surface"), F.col("price")) & ~F.isnan("price"))
    learn_prices(listings.filter(F.col("batch_ts") < F.lit(cutoff))).save(f"{folder}/model")
    estimated = estimate_prices(listings, PriceModel.load(spark, f"{folder}/model")).select("seq", "batch_ts", "price", "prix_estime")
    price_errors(estimated.filter(F.col("batch_ts") >= F.lit(cutoff))).write.parquet(f"{folder}/errors")
    return estimated
