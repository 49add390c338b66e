"""Content-addressed WARC archive.

Payload bytes are stored once per SHA-256; record headers are stored exactly as
written, each with the digest of its payload. Whole records are put together
again by joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rentlens.session import materialize, run_folder
from rentlens.sources.tables import read_table

CRLF = "\r\n"


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``folder``.

    Of equal payloads of at least ``min_bytes`` bytes, the one of the smallest
    page_id is a response record and the others are revisits that refer to it;
    smaller payloads are all responses. Null html is an empty payload. Repeated
    rows of that smallest page_id are responses as well; a row without page_id
    is the response only where no other row has its payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    stored.dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")
    entries = materialize(pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.sha2(payload, 256).alias("digest"), _base32_sha1(payload).alias("sha1"),
        F.octet_length(payload).cast("long").alias("n_bytes")))
    first = entries.filter(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    headers = entries.join(first, "digest", "left").withColumn("revisit", revisit)
    headers.select("page_id", "digest", _header().cast("binary").alias("header")).write.parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record): every record of the archive as its exact WARC bytes; a revisit has no block."""
    responses, revisits = _responses(spark, folder), _headers(spark, folder).filter("not response")
    blocks = responses.select("page_id", "header", "payload").unionByName(
        revisits.select("page_id", "header", F.lit("").cast("binary").alias("payload")))
    return blocks.select("page_id", F.concat("header", "payload", F.lit(CRLF * 2).cast("binary")).alias("record"))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the records say: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest are those of the payload as read back, once for each
    response; revisits take them from there, so a payload that very many pages
    share is not copied for them. A payload that doesn't match the digest in
    its record's header stops the job.
    """
    found = [F.octet_length("payload").cast("long").alias("payload_bytes"), _base32_sha1(F.col("payload")).alias("found_digest")]
    responses = materialize(_responses(spark, folder).select("page_id", "digest", "header", *found))
    stored = responses.groupBy("digest").agg(F.first("payload_bytes").alias("payload_bytes"), F.first("found_digest").alias("found_digest"))
    revisits = _headers(spark, folder).filter("not response").drop("response").join(stored, "digest")
    field = lambda name: F.regexp_extract(F.decode("header", "ISO-8859-1"), rf"\r\n{name}: ([^\r]*)", 1)
    checked = F.when(F.col("found_digest") == F.substring(field("WARC-Payload-Digest"), 6, 32), F.col("found_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload and digest differ in record "), field("WARC-Record-ID"))))
    refers_to = F.regexp_extract(field("WARC-Refers-To"), r"page:(-?\d+)>", 1)
    return responses.unionByName(revisits).select(
        "page_id", "payload_bytes", checked.alias("payload_digest"), field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"))


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    response = F.contains(F.decode("header", "ISO-8859-1"), F.lit(f"WARC-Type: response{CRLF}"))
    return spark.read.parquet(f"{folder}/headers").withColumn("response", response)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of the response records with their payloads. A payload that has changed in storage stops the job."""
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload differs from its digest "), "digest")).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", intact.alias("payload"))
    return _headers(spark, folder).filter("response").drop("response").join(payloads, "digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    folder = run_folder(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return archive_index(spark, folder)


def _base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: eight groups of 20 bits, four characters each."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header() -> Column:
    """Header lines of a record and the empty line after them."""
    record = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    kind = F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))
    refers_to = F.when(F.col("revisit"), F.concat(
        line("WARC-Refers-To", record(F.col("first_id"))),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise("")
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    length = F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("n_bytes")).cast("string")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", kind), line("WARC-Record-ID", record(F.col("page_id"))), line("WARC-Date", written),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        refers_to, line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", length), F.lit(CRLF))
