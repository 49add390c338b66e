"""Dashboard and KPI jobs over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import reports
from rentlens.sources.tables import read_table


def city_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean acquisition price per commune code, with the commune's name."""
    facts = read_table(spark, tables_dir, "loaded_facts").select("code_insee", "prix_acquisition")
    communes = read_table(spark, tables_dir, "communes").select("code_insee", "ville")
    return reports.city_distribution(facts, communes)


def listings_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listings_per_hour(read_table(spark, tables_dir, "loaded_facts"))


def indicator_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.indicator_trend(read_table(spark, tables_dir, "loaded_facts"))


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_kpis(read_table(spark, tables_dir, "loaded_facts"))


def top_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_opportunities(read_table(spark, tables_dir, "loaded_facts"), k=10)


# Reference SQL (DuckDB) stating what the jobs above return.

CITY_DISTRIBUTION_SQL = """
SELECT f.code_insee, CASE WHEN f.code_insee IS NULL THEN NULL ELSE coalesce(c.ville, f.code_insee) END AS ville,
       count(*) AS nb_annonces, avg(f.prix_acquisition) AS prix_moyen
FROM loaded_facts f LEFT JOIN communes c ON f.code_insee = c.code_insee
GROUP BY f.code_insee, c.ville
"""

LISTINGS_PER_HOUR_SQL = """
SELECT date_trunc('hour', date_creation) AS time, count(*) AS nb_annonces
FROM loaded_facts GROUP BY 1
"""

INDICATOR_TREND_SQL = """
SELECT date_creation AS time, avg(cashflow) AS cashflow_moyen, avg(rentabilite_brute) AS rentabilite_moyenne,
       avg(score_investissement) AS score_moyen
FROM loaded_facts GROUP BY 1
"""

PORTFOLIO_KPIS_SQL = """
SELECT count(*) AS total_listings, avg(rentabilite_brute) AS rentabilite_moyenne FROM loaded_facts
"""

TOP_OPPORTUNITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score_investissement DESC NULLS FIRST, listing_id) AS INTEGER) AS rank,
       listing_id, prix_acquisition, loyer_estime, cashflow, score_investissement
FROM loaded_facts
ORDER BY score_investissement DESC NULLS FIRST, listing_id
LIMIT 10
"""
