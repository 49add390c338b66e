"""Messages on the three topics: encoding rows as messages, decoding them back, the topic log.

A message has Kafka's record layout (topic, key, value, partition, offset,
timestamp). Rows are published as UTF-8 JSON values keyed by commune where the
collectors key them. Where no broker is reachable, the same records are kept
in a file-based topic log: a parquet folder with Kafka's columns that a
Structured Streaming file source reads in capped micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rentlens.functions.jsontext import is_json_object, utf8, with_decoded
from rentlens.schemas import LISTING_FIELDS, LISTING_SCHEMA, RATE_FIELDS, RATE_SCHEMA, RISK_FIELDS, RISK_SCHEMA
from rentlens.session import materialize
from rentlens.sources.fs import path_exists

LISTINGS_TOPIC = "raw-listings"
RISKS_TOPIC = "georisks"
RATES_TOPIC = "rates"
TOPICS = [LISTINGS_TOPIC, RISKS_TOPIC, RATES_TOPIC]
LISTING_PARTITIONS = 3

# The producer's delivery settings: every in-sync replica acknowledges, 3 retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}
MAX_MESSAGE_BYTES = 1 << 20  # a broker's default limit; larger messages can never be sent


def to_messages(df: DataFrame, topic: str, fields: list[str], key_field: str | None = None,
                headers: dict[str, Column] | None = None) -> DataFrame:
    """One message per row: a JSON object of ``fields`` (nulls written as JSON null), optionally keyed.

    An empty or null key field gives a null key. With ``headers``, messages get
    a column of that name, as the Kafka sink takes it.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    key = F.encode(F.nullif(F.col(key_field), F.lit("")), "UTF-8") if key_field else F.lit(None).cast("binary")
    extra = [F.array(*[F.struct(F.lit(name).alias("key"), F.encode(text.cast("string"), "UTF-8").alias("value"))
                       for name, text in headers.items()]).alias("headers")] if headers else []
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), F.encode(value, "UTF-8").alias("value"), *extra)


def listing_messages(listings: DataFrame, headers: dict[str, Column] | None = None) -> DataFrame:
    return to_messages(listings, LISTINGS_TOPIC, LISTING_FIELDS, key_field="code_insee", headers=headers)


def risk_messages(risks: DataFrame, headers: dict[str, Column] | None = None) -> DataFrame:
    return to_messages(risks, RISKS_TOPIC, RISK_FIELDS, key_field="code_insee", headers=headers)


def rate_messages(rates: DataFrame, headers: dict[str, Column] | None = None) -> DataFrame:
    return to_messages(rates, RATES_TOPIC, RATE_FIELDS, headers=headers)


def publish(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> dict[str, int]:
    """Send messages to Kafka with all-replica acknowledgement and retries (needs the Kafka connector).

    Returns the messages sent to each of the three topics, counted while sending.
    """
    sent = Observation("sent")
    counts = [F.count_if(F.col("topic") == topic).alias(topic) for topic in TOPICS]
    writer = messages.select("topic", "key", "value").observe(sent, *counts).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.save()
    return sent.get


def messages_per_topic(messages: DataFrame) -> DataFrame:
    """Messages, null keys and distinct partitions per topic (for send/consume reconciliation).

    Messages not sent yet have no partition; theirs are counted as 0.
    """
    partition = F.col("partition") if "partition" in messages.columns else F.lit(None)
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.countDistinct(partition).alias("partitions"),
    )


def write_topic_log(messages: DataFrame, folder: str, records_per_file: int = 1000, shares: int | None = None) -> None:
    """Append records to a file-based topic log, at most ``records_per_file`` per file.

    Files are laid out in (topic, partition, offset) order, so a reader taking
    one file per micro-batch consumes each partition in offset order. With
    ``shares``, runs of ``records_per_file`` offsets are dealt in turn to that
    many folders ``share=<n>``, each a log that a consumer of its own can read.
    """
    order, by = ["topic", "partition", "offset"], []
    laid_out = messages.repartitionByRange(*order)
    if shares:
        by = ["share"]
        laid_out = laid_out.withColumn("share", F.pmod(F.floor(F.col("offset") / records_per_file), F.lit(shares)))
    (laid_out.sortWithinPartitions(*by, *order)
     .write.mode("append").partitionBy(*by).option("maxRecordsPerFile", records_per_file).parquet(folder))


def send_to_log(messages: DataFrame, folder: str, max_bytes: int = MAX_MESSAGE_BYTES) -> None:
    """Append new messages to the topic log behind those it has; messages over ``max_bytes`` are left out and stop no other.

    Keyed messages of the listings topic are spread over its three partitions,
    as a broker would. Columns beyond those of a message, such as ``headers``,
    are kept.
    """
    spark = messages.sparkSession
    behind = 0
    if path_exists(spark, folder):
        behind = (spark.read.parquet(folder).agg(F.max("offset")).first()[0] or 0) + 1
    size = F.length("value") + F.coalesce(F.length("key"), F.lit(0))
    partition = F.when(F.col("topic") == LISTINGS_TOPIC, F.pmod(F.xxhash64("key"), F.lit(LISTING_PARTITIONS))).otherwise(0)
    placed = messages.filter(size <= max_bytes).withColumns({
        "partition": partition.cast("int"), "offset": F.monotonically_increasing_id() + behind, "timestamp": F.current_timestamp()})
    # Offsets are given once: sorting samples its input, which would give them again.
    write_topic_log(materialize(placed), folder)


def header(name: str) -> Column:
    """The text of a message's header, null if it has none of that name."""
    return F.get(F.filter("headers", lambda h: h["key"] == name), 0)["value"].cast("string")


def decode_listings(messages: DataFrame) -> DataFrame:
    """Typed listing rows of the listings topic; broken values give all-null fields.

    The broker time is kept as ``broker_timestamp``, beside the listing's own ``timestamp``.
    """
    listings = messages.filter(F.col("topic") == LISTINGS_TOPIC)
    decoded = with_decoded(listings, utf8(F.col("value")), LISTING_SCHEMA, "_v")
    return decoded.select(
        "partition", "offset", utf8(F.col("key")).alias("key"),
        *[F.col(f"_v.{c}").alias(c) for c in LISTING_FIELDS], F.col("timestamp").alias("broker_timestamp"),
    )


def decode_risks(messages: DataFrame) -> DataFrame:
    """Typed risk rows of the risks topic, no defaults filled; ``_complete`` marks whole JSON objects."""
    risks = messages.filter(F.col("topic") == RISKS_TOPIC).withColumn("_text", utf8(F.col("value")))
    decoded = with_decoded(risks, F.col("_text"), RISK_SCHEMA, "_v")
    return decoded.select("partition", "offset", *[F.col(f"_v.{c}").alias(c) for c in RISK_FIELDS],
                          is_json_object(F.col("_text")).alias("_complete"))


def decode_rates(messages: DataFrame, default_nominal: float | None = 4.5) -> DataFrame:
    """Typed rate records of the rates topic; a missing nominal rate becomes the scoring default."""
    rates = messages.filter(F.col("topic") == RATES_TOPIC).withColumn("_text", utf8(F.col("value")))
    decoded = with_decoded(rates, F.col("_text"), RATE_SCHEMA, "_v", strings_take_any_value=False)
    out = decoded.select("partition", "offset", *[F.col(f"_v.{c}").alias(c) for c in RATE_FIELDS],
                         is_json_object(F.col("_text"), allow_non_numeric=False).alias("_complete"),
                         F.col("timestamp").alias("broker_timestamp"))
    if default_nominal is not None:
        out = out.withColumn("taux_nominal_20ans", F.coalesce("taux_nominal_20ans", F.lit(default_nominal)))
    return out


def decode_topic(messages: DataFrame, topic: str, schema, strings_take_any_value: bool = True) -> DataFrame:
    """Messages of one topic with their value decoded into the columns of ``schema``.

    Other topics give nothing; a value that is not one complete JSON object
    gives all-null fields, with ``_complete`` false.
    """
    chosen = messages.filter(F.col("topic") == topic).withColumn("_text", utf8(F.col("value")))
    decoded = with_decoded(chosen, F.col("_text"), schema, "_v", strings_take_any_value)
    return decoded.select("partition", "offset", utf8(F.col("key")).alias("key"), "timestamp",
                          *[F.col(f"_v.{f.name}").alias(f.name) for f in schema.fields],
                          is_json_object(F.col("_text")).alias("_complete"))


def last_rate_message(messages: DataFrame) -> DataFrame:
    """The rate message with the highest offset, decoded, whole or not (no row if there is none)."""
    last = (messages.filter(F.col("topic") == RATES_TOPIC).groupBy("topic")
            .agg(F.max_by(F.struct("partition", "offset", "value", "timestamp"), F.col("offset")).alias("m"))
            .select("topic", "m.*"))
    return decode_rates(last, default_nominal=None).select("offset", *RATE_FIELDS)


def latest_rate(messages: DataFrame) -> DataFrame:
    """The rate in force: the complete rate record with the highest offset (no row if none)."""
    rates = decode_rates(messages, default_nominal=None).filter(F.col("_complete"))
    return rates.agg(F.max_by(F.struct(*RATE_FIELDS), F.col("offset")).alias("r"), F.max("offset").alias("offset")) \
        .filter(F.col("offset").isNotNull()).select("offset", *[F.col(f"r.{c}").alias(c) for c in RATE_FIELDS])
