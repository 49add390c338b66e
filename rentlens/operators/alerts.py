"""Offers far below their commune's recent market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.ids import normalize_uuid
from rentlens.operators.quality import is_valid_listing
from rentlens.operators.warehouse import first_per_key

BANDS_PER_E = 100  # price bands 1 % wide
ALERT_SCHEMA = T.StructType([
    T.StructField("listing_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("code_insee", T.StringType()), T.StructField("price", T.DoubleType()), T.StructField("prix_m2", T.DoubleType()),
    T.StructField("median_m2", T.DoubleType()), T.StructField("n_market", T.LongType()),
])


def market_offers(listings: DataFrame) -> DataFrame:
    """Listings that make up the market, with their price per square metre and day."""
    usable = is_valid_listing(F.col("surface"), F.col("price")) & ~F.isnan("price") & (F.length("code_insee") > 0)
    return listings.filter(usable).select(
        normalize_uuid(F.col("id")).alias("listing_id"), "seq", "batch_ts", "code_insee", "price",
        (F.col("price") / F.col("surface")).alias("prix_m2"), F.to_date("batch_ts").alias("day"))


def recent_medians(offers: DataFrame, days: int = 90, min_market: int = 10) -> DataFrame:
    """(code_insee, day, n_market, median_m2): per commune and day with offers, the exact median of the ``days`` days before.

    Markets of fewer than ``min_market`` offers are left out. Offers are first
    counted by price band, which tells the band that holds each median; only
    the prices of that band are then sorted. So what is sent for each of the
    days that an offer counts for is mostly band counts, not offers, and a
    commune with very many offers is spread over its days.
    """
    prices = offers.groupBy("code_insee", "day", "prix_m2").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("band", F.floor(F.log("prix_m2") * BANDS_PER_E))
    wanted = offers.select("code_insee", F.col("day").alias("market_day")).distinct()
    bands = (prices.groupBy("code_insee", "day", "band").agg(F.sum("n").alias("n"))
             .withColumn("market_day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
             .join(wanted, ["code_insee", "market_day"], "left_semi")
             .groupBy("code_insee", "market_day", "band").agg(F.sum("n").alias("n")))
    market = Window.partitionBy("code_insee", "market_day")
    # The median is the mean of the prices at these two ranks, which are one for an odd number.
    ranked = bands.withColumns({"n_market": F.sum("n").over(market),
                                "below": F.sum("n").over(market.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")}) \
        .withColumns({"low": F.floor((F.col("n_market") + 1) / 2), "high": F.floor((F.col("n_market") + 2) / 2)})
    middle = ranked.filter((F.col("n_market") >= min_market) & (F.col("below") < F.col("high")) & (F.col("below") + F.col("n") >= F.col("low")))
    counted = (prices.join(middle.drop("n"), ["code_insee", "band"])
               .filter((F.col("day") < F.col("market_day")) & (F.col("day") >= F.date_sub("market_day", days)))
               .groupBy("code_insee", "market_day", "band", "prix_m2", "n_market", "below", "low", "high").agg(F.sum("n").alias("n")))
    by_price = Window.partitionBy("code_insee", "market_day", "band").orderBy("prix_m2").rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.withColumn("reached", F.col("below") + F.sum("n").over(by_price))
    at = lambda rank: F.min(F.when(F.col("reached") >= F.col(rank), F.col("prix_m2")))
    return (reached.groupBy("code_insee", F.col("market_day").alias("day"), "n_market")
            .agg(((at("low") + at("high")) / 2).alias("median_m2")))


def opportunities(listings: DataFrame, days: int = 90, min_market: int = 10, share: float = 0.7) -> DataFrame:
    """The earliest offer of each listing that asks at most ``share`` of its commune's recent median per square metre."""
    offers = market_offers(listings)
    cheap = (offers.filter(F.col("listing_id").isNotNull()).join(recent_medians(offers, days, min_market), ["code_insee", "day"])
             .filter(F.col("prix_m2") <= share * F.col("median_m2")))
    return first_per_key(cheap.drop("day"), ["listing_id"], ["batch_ts", "seq"]).select(*ALERT_SCHEMA.fieldNames())
