"""Reports over the fact table and the listing feed (the dashboard panels and KPIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.timefmt import hour_start_ntz
from rentlens.operators.quality import is_valid_listing
from rentlens.params import DEFAULT_QUALITY, QualityRules


def city_distribution(facts: DataFrame, communes: DataFrame) -> DataFrame:
    """Listings and mean acquisition price per commune code, labelled with the commune name.

    Grouped by code, never by name. The aggregate is pre-combined per task
    before the shuffle, so a commune holding a large share of rows is harmless;
    the name lookup joins the small aggregated result to the commune table.
    """
    per_code = facts.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("nb_annonces"),
        F.avg("prix_acquisition").alias("prix_moyen"),
    )
    names = communes.select("code_insee", F.col("ville").alias("_name"))
    return (
        per_code.join(names, on="code_insee", how="left")
        .select("code_insee", F.coalesce(F.col("_name"), F.col("code_insee")).alias("ville"), "nb_annonces",
                "prix_moyen")
        .orderBy(F.desc("nb_annonces"), F.asc_nulls_last("code_insee"))
    )


def listings_per_hour(facts: DataFrame) -> DataFrame:
    """Loaded listings per hour of load time; empty hours are absent."""
    return (
        facts.groupBy(hour_start_ntz(F.col("date_creation")).alias("time"))
        .agg(F.count(F.lit(1)).alias("nb_annonces"))
        .orderBy("time")
    )


def indicator_trend(facts: DataFrame) -> DataFrame:
    """Mean cashflow, gross yield and score per load batch."""
    return (
        facts.groupBy(F.col("date_creation").alias("time"))
        .agg(
            F.avg("cashflow").alias("cashflow_moyen"),
            F.avg("rentabilite_brute").alias("rentabilite_moyenne"),
            F.avg("score_investissement").alias("score_moyen"),
        )
        .orderBy("time")
    )


def portfolio_kpis(facts: DataFrame) -> DataFrame:
    """Total listings loaded and their mean gross yield."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("rentabilite_brute").alias("rentabilite_moyenne"),
    )


def market_trends(listings: DataFrame, rules: QualityRules = DEFAULT_QUALITY) -> DataFrame:
    """Mean price per square metre and listing count per city and day, over listings passing the gate."""
    day = F.to_date(F.try_to_timestamp(F.col("batch_date"), F.lit("yyyy-MM-dd")))
    valid = listings.filter(is_valid_listing(F.col("surface"), F.col("price"), rules))
    return (
        valid.withColumn("date_jour", day)
        .filter(F.col("ville").isNotNull() & F.col("date_jour").isNotNull())
        .groupBy("ville", "date_jour")
        .agg(
            F.avg(F.col("price") / F.col("surface")).alias("prix_m2_moyen"),
            F.count(F.lit(1)).cast("int").alias("nb_annonces"),
        )
    )


def top_opportunities(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k best scores (nulls first, as the warehouse sorts descending), ties by listing_id.

    A global top-k: Spark keeps k rows per task and merges them, so nothing
    but k rows per partition ever moves.
    """
    top = facts.orderBy(F.desc_nulls_first("score_investissement"), F.asc("listing_id")).limit(k)
    w = Window.orderBy(F.desc_nulls_first("score_investissement"), F.asc("listing_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "listing_id", "prix_acquisition", "loyer_estime", "cashflow", "score_investissement",
    )


def preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The n scored listings with the smallest id (ties by seq), as printed after a scoring run."""
    return (
        enriched.filter(F.col("id").isNotNull())
        .orderBy("id", "seq")
        .limit(n)
        .select("seq", "id", "ville", "price", "loyer_estime", "cashflow", "rentabilite_brute",
                "score_investissement")
    )
