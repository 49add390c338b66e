"""JSON Lines inputs and outputs of the scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.jsontext import is_json_object
from rentlens.schemas import LISTING_SCHEMA, RATE_SCHEMA, RISK_SCHEMA

ENRICHED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
    *LISTING_SCHEMA.fields,
    *RISK_SCHEMA.fields[1:],
    T.StructField("risques_complets", T.BooleanType()),
    T.StructField("mensualite", T.DoubleType()),
    T.StructField("loyer_estime", T.DoubleType()),
    T.StructField("cashflow", T.DoubleType()),
    T.StructField("rentabilite_brute", T.DoubleType()),
    T.StructField("score_investissement", T.DoubleType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("spark_processed_at", T.TimestampType()),
])


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing JSON Lines with the fixed schema; a malformed line becomes an all-null row."""
    return spark.read.schema(LISTING_SCHEMA).option("mode", "PERMISSIVE").json(path)


def read_risks(spark: SparkSession, path: str) -> DataFrame:
    """Risk JSON Lines with the fixed schema."""
    return spark.read.schema(RISK_SCHEMA).option("mode", "PERMISSIVE").json(path)


def read_rates(spark: SparkSession, path: str, default_nominal: float = 4.5) -> DataFrame:
    """One rate object (possibly ``{}``); a missing nominal rate becomes ``default_nominal``."""
    rates = spark.read.schema(RATE_SCHEMA).option("multiLine", True).json(path)
    return rates.withColumn("taux_nominal_20ans", F.coalesce("taux_nominal_20ans", F.lit(default_nominal)))


def write_enriched(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with JSON Lines, one object per row, null fields left out.

    Files are written in parallel by every task; one file only on request,
    since a single file serialises the whole write through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_enriched(spark: SparkSession, path: str, schema: T.StructType = ENRICHED_SCHEMA) -> DataFrame:
    """Read every ``*.json`` file of a folder; blank and unparsable lines are skipped.

    Lines are read as text and only those holding one complete JSON object are
    decoded, so the row count never depends on which columns are selected.
    """
    lines = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true").text(path)
    parsed = lines.filter(is_json_object(F.col("value"), allow_non_numeric=True)) \
        .select(F.from_json("value", schema).alias("r"))
    return parsed.select("r.*")
