"""The whole warehouse from the raw inputs, in one run and one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.properties import flag_properties, property_rows
from rentlens.operators.quality import split_by_quality
from rentlens.operators.rates import rates_from_pages
from rentlens.operators.warehouse import to_fact_rows
from rentlens.plans.batch_jobs import run_batches
from rentlens.plans.quality_jobs import market_trends_daily
from rentlens.plans.risk_jobs import commune_risk_latest
from rentlens.schemas import FACT_FIELDS, WAREHOUSE_TABLES
from rentlens.session import materialize, run_folder
from rentlens.sources.tables import read_table
from rentlens.sources.versions import VersionedTables
from rentlens.sources.warehouse import rate_rows


def fill_warehouse(tables: VersionedTables, tables_dir: str) -> int:
    """Bring all six tables up to the inputs under ``tables_dir`` and return the version in force.

    Facts are only ever added: a new warehouse starts with those of
    ``loaded_facts``, and every batch adds its listings with unknown ids. The
    other tables are computed anew and replaced where their rows differ. In the
    same commit, what was turned away is set aside with its reason:
    ``rejected_listings``, ``failed_facts``, ``failed_properties`` and
    ``stopped_batches`` (those with an inconsistent rate). A second run over the
    same inputs changes nothing.
    """
    spark = tables.spark
    source = {name: read_table(spark, tables_dir, name) for name in (
        "listing_feed", "risk_replies", "rate_snapshots", "loaded_facts", "communes", "property_records")}
    changes: dict[str, list[str]] = {}
    if "fact_listings" not in tables:
        changes = tables.addition("fact_listings", source["loaded_facts"].select(*FACT_FIELDS))
    facts = tables.read("fact_listings") if "fact_listings" in tables else source["loaded_facts"].select(*FACT_FIELDS)
    run = run_batches(source["listing_feed"], source["risk_replies"], source["rate_snapshots"], facts)
    classified = materialize(run.classified)
    new = tables.addition("fact_listings", to_fact_rows(classified.filter("status = 'inserted'")).select(*FACT_FIELDS))
    if new:
        changes["fact_listings"] = changes.get("fact_listings", []) + new["fact_listings"]

    properties = flag_properties(source["property_records"])
    contents = {
        "dim_location": source["communes"].dropDuplicates(["code_insee"]),
        "dim_properties": property_rows(properties),
        "agg_market_trends": market_trends_daily(spark, tables_dir),
        "ref_georisques": commune_risk_latest(spark, tables_dir),
        "ref_taux": rate_rows(rates_from_pages(source["rate_snapshots"])),
    }
    for name, rows in contents.items():
        changes |= tables.replacement(name, rows.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_TABLES[name][0].fields]))
    set_aside = {
        "rejected_listings": split_by_quality(source["listing_feed"])[1],
        "failed_facts": classified.filter("status = 'failed'").drop("status"),
        "failed_properties": properties.filter("failure IS NOT NULL"),
        "stopped_batches": run.inconsistent_batches,
    }
    for name, rows in set_aside.items():
        changes |= tables.replacement(name, rows)
    return tables.commit(changes)


def build_warehouse(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Fill the warehouse under ``folder`` (by default a new one); rows per table afterwards."""
    tables = VersionedTables(spark, folder or run_folder(spark, "build_warehouse"))
    fill_warehouse(tables, tables_dir)
    tables.register_views()
    counts = [tables.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in WAREHOUSE_TABLES]
    whole = counts[0]
    for one in counts[1:]:
        whole = whole.unionByName(one)
    return whole
