"""Mixing of sources to target weights, counted in words.

Every document gets a random key from a hash, so any range of keys is a random
part of its source. Sums per key range give each source's running total without
sorting it; only the range in which the budget ends is sorted, and the mix ends
there to the word. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rentlens.session import materialize
from rentlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Key ranges per source are 2 ** RANGE_BITS.
RANGE_BITS = 12


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words the mix takes of it).

    Sources in the order of their names, null last, get ``weights`` in turn and
    share the words of all documents by them. No source gives more than
    ``most_epochs`` times its words; what it can't give the others take over by
    weight. A source is repeated whole as often as its target allows; a random
    part of it fills the rest, of which the last document is cut. Equal rows
    have equal keys and are taken alike. Null texts have no words.
    """
    sized = _sized(docs)
    return _taken(sized, _cuts(sized, weights, most_epochs)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """The mix as rows of ``docs``: a document comes once per epoch, and the one at the cut shortened.

    Of ``docs``, columns text and n_chars follow the cut. Documents without
    words add nothing to a mix and are left out.
    """
    sized = _sized(docs)
    cuts = _cuts(sized, weights, most_epochs).withColumnRenamed("source", "cut_source")
    size, key = F.regexp_count("text", F.lit(WORD)), _key()
    plan = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), size.alias("size"), key.alias("key"))
    plan = plan.join(cuts, F.col("doc.source").eqNullSafe(F.col("cut_source")))
    copies = F.concat(F.array_repeat(F.col("size"), F.col("epochs").cast("int")), F.array(_part()))
    rows = plan.select("doc", "size", F.explode(copies).alias("words")).filter("words > 0")
    pieces = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), ""))
    rows = rows.select("doc", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at weights 5, 2 and 1."""
    return mix(read_table(spark, tables_dir, "documents"))


def _key():
    return F.xxhash64(F.lit("mix"), F.col("doc_id"), F.xxhash64("text"))


def _sized(docs: DataFrame) -> DataFrame:
    """Words and random key of every document, written once since several steps read them."""
    return materialize(docs.select("doc_id", "source", _key().alias("key"),
                                   F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))


def _part():
    """Words that the last, partial epoch takes of a document."""
    return (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(F.lit(0)))


def _taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.withColumnRenamed("source", "cut_source")
    return sized.join(cuts, sized["source"].eqNullSafe(cuts["cut_source"])).withColumn(
        "taken", (F.col("size") * F.col("epochs") + _part()).cast("long"))


def _targets(sized: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """(source, source_size, target). The window runs over one row per source, not over documents."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = sources.select("source", "source_size", weight.alias("weight"), (most_epochs * F.col("source_size")).alias("most"))
    # Sources are used up in the order of most / weight. The words per weight that the others then get
    # rise until the last source that is used up, and fall after it.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    return levels.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def _cuts(sized: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Per source: whole epochs, and the key and words at which the partial epoch ends."""
    targets = materialize(_targets(sized, weights, most_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", (F.round("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    ranged = sized.withColumn("key_range", F.shiftright("key", 64 - RANGE_BITS))
    sums = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    running = F.sum("range_size").over(Window.partitionBy("source").orderBy("key_range")) - F.col("range_size")
    goal = targets.select(F.col("source").alias("goal_source"), "rest")
    last = (sums.withColumn("before", running).join(goal, F.col("source").eqNullSafe(F.col("goal_source")))
            .filter("before < rest and rest <= before + range_size")
            .select("goal_source", F.col("key_range").alias("last_range"), "before", "rest"))
    inside = ranged.join(last, F.col("source").eqNullSafe(F.col("goal_source")) & (F.col("key_range") == F.col("last_range")))
    until = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = (inside.withColumn("until", until).filter("until - size < rest and rest <= until")
            .select(F.col("source").alias("end_source"), F.col("key").alias("cut_key"),
                    (F.col("rest") - F.col("until") + F.col("size")).alias("cut_words")))
    return targets.join(ends, targets["source"].eqNullSafe(ends["end_source"]), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_words")
