"""Quality rules over documents: text measures, and lines that many documents of one host share.

Everything is a DataFrame expression: texts never leave Spark's own execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm.columns import same_columns
from rentlens.session import materialize
from rentlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    """``min_words``: fewer words fail. ``max_repeat_percent``: larger shares of words in repeated windows fail.

    ``max_percent``: a line that a larger share of a host's different texts hold
    is the site's own line, not a document's, provided that more texts than
    ``max_documents`` hold it. ``min_left_percent``: a document fails
    when less of its characters would remain without such lines.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_documents: int = 50
    max_percent: int = 10
    min_left_percent: int = 33


def judge(docs: DataFrame, limits: QualityLimits = QualityLimits(), host: str = "source") -> DataFrame:
    """One row per document with its measures, base_failed and kept.

    Lines are compared in lower case, without outer white space and with digits
    made alike. Equal texts count once, so copies of a good document do not
    turn it into a site notice. Of the texts that pass the other rules, the one
    of the smallest doc_id that holds a line keeps it. Null and blank texts have no words and fail. Repeated rows get equal
    results; a null host is a host of its own.
    """
    return _judged(docs, limits, host).drop("site_positions")


def _judged(docs: DataFrame, limits: QualityLimits, host: str) -> DataFrame:
    """The result of ``judge`` with the positions of the lines that are the site's and kept by another text."""
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    measured = materialize(measures(docs).withColumn("base_failed", base_failed))
    site = _site_lines(docs, measured, limits, host)
    left = F.col("n_chars") - F.coalesce("site_chars", F.lit(0))
    return measured.join(
        site, measured["doc_id"].eqNullSafe(site["site_doc"]) & (measured["text_key"] == site["site_text"]), "left").select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (100 * left >= limits.min_left_percent * F.col("n_chars"))).alias("kept"), "site_positions")


def drop_rejected(docs: DataFrame, limits: QualityLimits = QualityLimits(), host: str = "source") -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects, and without the lines of their site in the others.

    One text of the site keeps each such line. n_chars, if there, is changed to
    what remains.
    """
    # Written first: a filter on the verdict would otherwise be pushed below the measures and repeat them.
    kept = materialize(_judged(docs, limits, host)).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"), "site_positions").dropDuplicates(["kept_id", "kept_text"])
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_text"])
    own_lines = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(kept["site_positions"], i))
    text = F.when(kept["site_positions"].isNull(), docs["text"]).otherwise(F.array_join(own_lines, "\n"))
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.join(kept, same).select(*same_columns(docs, changed))


def measures(docs: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, with a hash of the text.

    n_repeat_words counts the words that lie in a window of eight words found
    at least twice in the text, the first find included.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.char_length(F.regexp_replace("text", pattern, ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    step = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    step = step.select(
        "doc_id", "text_key", F.char_length("text").alias("n_chars"), without(r"[\x20\x09-\x0D]+").alias("word_chars"),
        (F.char_length("text") - without(SYMBOL)).alias("n_symbols"), lines.alias("lines"),
        F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    step = step.select(
        "doc_id", "text_key", "n_chars", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("words").alias("n_words"),
        F.transform(starts, lambda start: F.xxhash64(F.slice("words", start, WINDOW))).alias("windows"))
    longs = [F.col(c).cast("long").alias(c) for c in ("n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines")]
    # Windows in the order of their hashes, so that equal ones are neighbours; most texts repeat none.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    numbered = F.transform("windows", lambda window, start: F.struct(window.alias("hash"), start.alias("start")))
    step = step.select("doc_id", "text_key", *longs, F.when(repeats, F.sort_array(numbered)).alias("ordered"))
    like = lambda window, index: F.get("ordered", index)["hash"] == window["hash"]
    found = F.filter("ordered", lambda window, i: like(window, i - 1) | like(window, i + 1))
    step = step.withColumn("starts", F.sort_array(F.transform(found, lambda window: window["start"]))).drop("ordered")
    reach = F.transform("starts", lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - start, F.lit(WINDOW))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, words: total + words)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("starts")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return judge(read_table(spark, tables_dir, "documents")).drop("text_key")


def _site_lines(docs: DataFrame, measured: DataFrame, limits: QualityLimits, host: str) -> DataFrame:
    """Per text with lines of its site that another text keeps: site_doc, site_text, the length of these lines and where they stand."""
    lines = _lines(docs, host)
    sizes = (docs.select(F.col(host).alias("sized"), F.xxhash64("text").alias("text_key")).distinct()
             .groupBy("sized").agg(F.count(F.lit(1)).alias("host_texts")))
    common = (lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"))
              .filter(F.col("texts") > limits.max_documents))
    common = (common.join(sizes, F.col("host").eqNullSafe(F.col("sized")))
              .filter(100 * F.col("texts") > limits.max_percent * F.col("host_texts"))
              .select(F.col("host").alias("site"), F.col("line").alias("site_line")))
    held = materialize(lines.join(common, F.col("host").eqNullSafe(F.col("site")) & (F.col("line") == F.col("site_line"))).drop("host", "line"))
    passed = measured.filter(~F.col("base_failed")).select(F.col("doc_id").alias("passed_id"), F.col("text_key").alias("passed_text"))
    text = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    keepers = (held.join(passed, F.col("doc_id").eqNullSafe(F.col("passed_id")) & (F.col("text_key") == F.col("passed_text")), "left_semi")
               .groupBy(F.col("site").alias("kept_site"), F.col("site_line").alias("kept_line")).agg(F.min(text).alias("keeper")))
    return (held.join(keepers, F.col("site").eqNullSafe(F.col("kept_site")) & (F.col("site_line") == F.col("kept_line")), "left")
            .filter(~text.eqNullSafe(F.col("keeper")))
            .select(F.col("doc_id").alias("site_doc"), F.col("text_key").alias("site_text"), "position", "line_chars").distinct()
            .groupBy("site_doc", "site_text").agg(F.sum("line_chars").alias("site_chars"), F.collect_list("position").alias("site_positions")))


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """Every line with a word: its host, a hash of its normalised form, its length and where it stands."""
    outer = F.lit(" \t\n\x0b\f\r")
    return (docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_key"),
                        F.posexplode(F.split("text", "\n")).alias("position", "text_line"))
            .filter(F.col("text_line").rlike(WORD))
            .select("host", F.xxhash64(F.regexp_replace(F.lower(F.btrim("text_line", outer)), "[0-9]+", "0")).alias("line"),
                    "doc_id", "text_key", "position", F.char_length("text_line").alias("line_chars")))
