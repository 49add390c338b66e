"""Staging each batch's three inputs under its batch id.

Layout: ``<root>/batch_id=batch_<yyyyMMdd_HHmmss>/input=<listings|risks|rates>/``,
JSON Lines text. All batches are written by one job, partitioned by batch and
input, with dynamic partition overwrite, so restaging a batch replaces that
batch only. A missing input is still written: an empty line for listings or
risks (a JSON Lines file with no record) and ``{}`` for the rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.jsontext import is_json_object, with_decoded
from rentlens.functions.timefmt import batch_id
from rentlens.operators.enrich import RunCounts, score
from rentlens.operators.quality import keep_priced
from rentlens.operators.risks import fill_risk_defaults
from rentlens.params import DEFAULT_SCORING
from rentlens.schemas import (
    INDICATOR_FIELDS, LISTING_FIELDS, LISTING_SCHEMA, RATE_FIELDS, RATE_SCHEMA, RISK_FIELDS, RISK_SCHEMA,
)
from rentlens.sources.fs import path_exists

INPUTS = ["listings", "risks", "rates"]
LISTINGS_PER_FILE = 100_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SCORED_SCHEMA = T.StructType([
    *LISTING_SCHEMA.fields, *RISK_SCHEMA.fields[1:], T.StructField("risques_complets", T.BooleanType()),
    *[T.StructField(name, T.DoubleType()) for name in INDICATOR_FIELDS], T.StructField("spark_processed_at", T.TimestampType()),
])


def _lines(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.select("batch_ts", F.to_json(F.struct(*fields)).alias("value"))


def staged_lines(listings: DataFrame, risks: DataFrame, rates: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_id, input, value, part) lines of every batch in ``batches`` (a frame of batch_ts).

    Of several rate rows, one with the largest nominal rate counts. ``part`` is
    0, except in a batch with more than ``LISTINGS_PER_FILE`` listings, which is
    split by their input partition: the number of files follows the number of
    batches, however many partitions the feed is read in.
    """
    keys = batches.select("batch_ts").distinct()
    parts = listings.groupBy("batch_ts").agg(F.ceil(F.count(F.lit(1)) / LISTINGS_PER_FILE).alias("parts")).join(keys, "batch_ts", "left_semi")
    listing_lines = listings.withColumn("source", F.spark_partition_id()).join(parts, "batch_ts").select(
        "batch_ts", F.to_json(F.struct(*LISTING_FIELDS)).alias("value"), F.pmod("source", "parts").alias("part"))
    risk_lines = _lines(risks.withColumnRenamed("collected_at", "batch_ts").join(keys, "batch_ts", "left_semi"),
                        RISK_FIELDS)
    one_rate = (
        rates.join(keys, "batch_ts", "left_semi")
        .groupBy("batch_ts").agg(F.max(F.struct("taux_nominal_20ans", *RATE_FIELDS[:2], RATE_FIELDS[3])).alias("r"))
        .select("batch_ts", F.to_json(F.struct(*[f"r.{c}" for c in RATE_FIELDS]), {"ignoreNullFields": "false"}).alias("value"))
    )
    placeholders = keys.select("batch_ts", F.explode(F.array(*[F.lit(i) for i in INPUTS])).alias("input"))
    present = (
        listing_lines.withColumn("input", F.lit("listings"))
        .unionByName(risk_lines.withColumn("input", F.lit("risks")), allowMissingColumns=True)
        .unionByName(one_rate.withColumn("input", F.lit("rates")), allowMissingColumns=True)
    )
    missing = (
        placeholders.join(present.select("batch_ts", "input").distinct(), ["batch_ts", "input"], "left_anti")
        .withColumn("value", F.when(F.col("input") == "rates", F.lit("{}")).otherwise(F.lit("")))
    )
    return present.unionByName(missing, allowMissingColumns=True).fillna({"part": 0}).withColumn(
        "batch_id", F.concat(F.lit("batch_"), batch_id(F.col("batch_ts"))))


def stage_batches(listings: DataFrame, risks: DataFrame, rates: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Write (or replace) the staged inputs of every batch in ``batches``; returns their counts.

    Counts come from the inputs, so the lines are computed once, by the write. A new staging root is written with a plain append; an existing one with
    dynamic partition overwrite, which replaces exactly the batches written.
    """
    lines = staged_lines(listings, risks, rates, batches).select("batch_id", "input", "value", "part")
    spark = lines.sparkSession
    writer = lines.repartition(_writers(spark), "batch_id", "part").drop("part").write.partitionBy("batch_id", "input")
    if path_exists(spark, root):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.text(root)
    return input_counts(listings, risks, rates, batches)


def _writers(spark: SparkSession) -> int:
    """Tasks of a write of many small files. A stated number keeps adaptive execution from merging it into a few tasks."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def input_counts(listings: DataFrame, risks: DataFrame, rates: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch in ``batches``: its listings and risk rows, and whether it has a rate row."""
    per_input = [
        listings.groupBy("batch_ts").agg(F.count(F.lit(1)).alias("n_listings")),
        risks.groupBy(F.col("collected_at").alias("batch_ts")).agg(F.count(F.lit(1)).alias("n_risks")),
        rates.select("batch_ts").distinct().withColumn("has_rate", F.lit(True)),
    ]
    counts = batches.select("batch_ts").distinct()
    for counted in per_input:
        counts = counts.join(counted, "batch_ts", "left")
    return counts.fillna({"n_listings": 0, "n_risks": 0, "has_rate": False}).select(
        F.concat(F.lit("batch_"), batch_id(F.col("batch_ts"))).alias("batch_id"), "n_listings", "n_risks", "has_rate")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per batch: listing and risk records and whether a rate record is present."""
    record = F.length(F.trim("value")) > 0
    return lines.groupBy("batch_id").agg(
        F.count_if((F.col("input") == "listings") & record).alias("n_listings"),
        F.count_if((F.col("input") == "risks") & record).alias("n_risks"),
        F.coalesce(F.max(F.when(F.col("input") == "rates", F.col("value") != "{}")), F.lit(False)).alias("has_rate"),
    )


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines with their batch_id and input, blank lines included."""
    return _read_batches(spark, root)


def _read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The lines under ``root``, whose batch folders are listed many to a task: by default Spark starts a task for each."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.text(root)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def staged_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per staged batch, read back from the staging root."""
    return line_counts(read_staged(spark, root))


def score_staged(spark: SparkSession, root: str, out: str) -> RunCounts:
    """Score every batch staged under ``root`` from its own files into JSON Lines under ``out``.

    A listing joins each of its batch's risk rows with its commune code. A line
    that isn't a JSON object adds nothing; an empty risk file or rate object
    gives the defaults. Each batch has its own folder, so scoring it again
    replaces its own output only; a batch without results gets an empty line.
    Returns the numbers of listings read and rows written.
    """
    lines = read_staged(spark, root)

    def records(name: str, schema: T.StructType) -> DataFrame:
        chosen = lines.filter((F.col("input") == name) & is_json_object(F.col("value")))
        return with_decoded(chosen, F.col("value"), schema, "record", checked=True).select("batch_id", "record.*")

    seen, written = Observation("staged_listings"), Observation("staged_scored")
    listings = records("listings", LISTING_SCHEMA).observe(seen, F.count(F.lit(1)).alias("n_input"))
    risks = records("risks", RISK_SCHEMA).filter(F.length("code_insee") > 0)
    rates = records("rates", RATE_SCHEMA).groupBy("batch_id").agg(F.max("taux_nominal_20ans").alias("taux_nominal_20ans"))
    joined = keep_priced(listings).join(risks, ["batch_id", "code_insee"], "left").join(rates, "batch_id", "left")
    rated = fill_risk_defaults(joined).fillna({"taux_nominal_20ans": DEFAULT_SCORING.default_nominal_rate})
    scored = score(rated).withColumns({"risques_complets": F.lit(True), "spark_processed_at": F.current_timestamp()}).observe(
        written, F.count(F.lit(1)).alias("n_output"))
    fields = [f.name for f in SCORED_SCHEMA.fields]
    rows = scored.select("batch_id", F.to_json(F.struct(*fields)).alias("value"))
    # Every staged batch has a rate file, so the others needn't be opened again for its name.
    blank = lines.filter(F.col("input") == "rates").select("batch_id").distinct().withColumn("value", F.lit(""))
    # The cost is per file: one per batch, written by every core, and a plain append where there is nothing to replace.
    writer = rows.unionByName(blank).repartition(_writers(spark), "batch_id").write.partitionBy("batch_id")
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic") if path_exists(spark, out) else writer.mode("append")
    writer.text(out)
    return RunCounts(seen, written)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """The scored rows of every batch under ``out``, with the time part of the batch's name as ``batch_id``."""
    lines = _read_batches(spark, out).filter(F.col("value") != "")
    return lines.select(F.regexp_replace("batch_id", "^batch_", "").alias("batch_id"),
                        F.from_json("value", SCORED_SCHEMA).alias("r")).select("batch_id", "r.*")
