"""How far the sources of a language differ from each other in the words they use.

Every source's word shares are compared with those of every other source of its
language, and the words that set it apart from the language as a whole are
listed. Shares are whole billionths after smoothing, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Every byte outside words becomes a space and A-Z become a-z; bytes of other letters are from 0x80 on.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SMOOTHING = 5
#: Sources compared by one task with as many others, terms of one task's arrays, and terms a worker counts before it sends them on.
BLOCK, SLICE, COUNTED = 16, 1 << 16, 400_000
PIECE = 1 << 20
#: Size in bits of the filter by which workers leave out rare terms before they send any, whatever the number of terms.
FILTER_BITS = 1 << 24


def audit(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair``: the distance to each other source, over all terms that at
    least ``least_docs`` documents of the language hold. Part ``term``: the
    ``top`` terms that are more frequent in the source than in its language.
    Null text, lang and source count as empty; an empty source is a source like
    others. Repeated rows count each time. A source without terms is compared by
    its smoothed shares; a language without common terms has distances of 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    common = _term_counts(docs.select("lang", F.lit("").alias("source"), "text")).groupBy("lang", "term").agg(
        F.sum("count").alias("docs")).filter(F.col("docs") >= least_docs)
    terms = materialize(common.select("lang", "term", F.monotonically_increasing_id().alias("term_id")))
    counts = materialize(_term_counts(docs, likely=_term_filter(terms)).join(terms.hint("shuffle_hash"), ["lang", "term"]).groupBy("lang", "source", "term_id", "term").agg(F.sum("count").alias("count")))

    langs = counts.groupBy("lang").agg(F.countDistinct("term_id").alias("n_terms"), F.sum("count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                          .fillna(0, ["total", "n_terms", "lang_total"]))
    pairs = _distances(counts, sources)
    both = pairs.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("of"), "value")
    return (_ranked(both.select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value"))
            .unionByName(_ranked(_telling_terms(counts, sources)).filter(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of the documents table, and the terms that mark each."""
    return audit(read_table(spark, tables_dir, "documents"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _share(count: str, total: str) -> Column:
    """Smoothed share in billionths, from 1 up, three digits at a time as in ``shares``."""
    divide = lambda a, b: F.call_function("div", a, b)
    size, rest = F.col(total) + SMOOTHING * F.col("n_terms"), F.col(count) + SMOOTHING
    whole, rest = divide(rest, size), rest % size
    for _ in range(3):
        whole, rest = whole * 1000 + divide(rest * 1000, size), rest * 1000 % size
    return whole + 1


def _telling_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    in_lang = counts.groupBy("lang", "term_id").agg(F.sum("count").alias("lang_count"))
    shares = counts.join(in_lang, ["lang", "term_id"]).join(sources, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_share("count", "total") - _share("lang_count", "lang_total")).alias("value"))
    return shares.filter("value > 0")


def _distances(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every unordered pair of sources of a language.

    Sources are dealt into blocks and terms into slices, so a task holds the
    arrays of two blocks over one slice. Terms that neither source has are
    priced together at the end.
    """
    blocks = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = sources.join(blocks, "lang").withColumns({
        "own": F.pmod(F.xxhash64("source"), "blocks").cast("int"),
        "slices": F.greatest(F.ceil(F.col("n_terms") / SLICE), F.lit(1)).cast("int")})
    slice_of = F.pmod(F.xxhash64("term_id"), F.col("slices")).cast("int")
    arrays = counts.join(placed.select("lang", "source", "slices"), ["lang", "source"]).groupBy("lang", "source", slice_of.alias("slice")).agg(
        F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("held"))
    tasks = (placed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .join(arrays, ["lang", "source", "slice"], "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", "slice", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "source",
                     "total", "n_terms", F.col("held.term_id").alias("ids"), F.col("held.count").alias("counts")))
    parts = tasks.groupBy("lang", "slice", "low", "high").applyInPandas(
        _price_pairs, "lang string, a string, b string, value long, united long, absent long, n_terms long")
    return parts.groupBy("lang", "a", "b").agg(
        (F.sum("value") + (F.max("n_terms") - F.sum("united")) * F.max("absent")).alias("value"))


def _price_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    lang, n_terms, apart = rows["lang"].iloc[0], int(rows["n_terms"].iloc[0]), rows["low"].iloc[0] != rows["high"].iloc[0]
    held = []
    for row in rows.itertuples():
        ids = np.array([] if row.ids is None else row.ids, np.int64)
        counts = np.array([] if row.counts is None else row.counts, np.int64)
        size = int(row.total) + SMOOTHING * n_terms
        held.append((row.source, row.own, ids, shares(counts, size), int(shares(np.zeros(1, np.int64), size)[0])))
    priced = []
    for (a, own, ids_a, p_a, none_a), (b, other, ids_b, p_b, none_b) in combinations(held, 2):
        if apart and own == other:
            continue
        in_a, in_b = overlap(ids_a, ids_b)
        value = (np.abs(p_a[in_a] - p_b[in_b]).sum() + np.abs(np.delete(p_a, in_a) - none_b).sum()
                 + np.abs(np.delete(p_b, in_b) - none_a).sum())
        priced.append((lang, a, b, value, len(ids_a) + len(ids_b) - len(in_a), abs(none_a - none_b), n_terms) if a < b else
                      (lang, b, a, value, len(ids_a) + len(ids_b) - len(in_a), abs(none_a - none_b), n_terms))
    return pd.DataFrame(priced, columns=["lang", "a", "b", "value", "united", "absent", "n_terms"])


def shares(counts: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(1e9 * (count + SMOOTHING) / size), by long division in base 1000 so that products fit 64 bits up to a size of 9e15."""
    if not size:
        return np.zeros(len(counts), np.int64)
    whole, rest = np.divmod(counts + SMOOTHING, size)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digit
    return whole + 1


def overlap(a: np.ndarray, b: np.ndarray, stride: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted arrays of the values that both have.

    The shorter array gallops through the longer: for each stride of it, the
    reach into the longer one is doubled until it covers the stride, and only
    that stretch is searched.
    """
    if len(a) > len(b):
        return overlap(b, a, stride)[::-1]
    at, found = 0, [np.empty((2, 0), np.int64)]
    for start in range(0, len(a), stride):
        few, reach = a[start:start + stride], stride
        while at + reach < len(b) and b[at + reach] < few[-1]:
            reach *= 2
        stretch = b[at:at + reach + 1]
        place = np.searchsorted(stretch, few)
        hit = np.flatnonzero(np.append(stretch, -1)[place] == few)
        found.append(np.stack([start + hit, at + place[hit]]))
        at += int(place[-1])
    places = np.concatenate(found, axis=1)
    return places[0], places[1]


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for the hash of every term. Other terms may share a bit, so what passes the filter must still be looked up."""
    bit = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS))
    words = terms.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toPandas()
    held = np.zeros(FILTER_BITS // 32, np.uint32)
    held[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return held


def _term_counts(docs: DataFrame, likely: np.ndarray | None = None) -> DataFrame:
    """(lang, source, term, count): sums over the rows that a worker read, several rows per term in all.

    With a filter of terms, counts occurrences of the terms that pass it;
    without, the texts that hold each term.
    """
    return docs.select("lang", "source", "text").mapInArrow(_counter(likely), "lang string, source string, term string, count long")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _counter(likely: np.ndarray | None):
    def rows(groups: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counted in groups.items():
            terms, counts = pa.array(counted.keys(), pa.binary()), pa.array(counted.values(), pa.int64())
            if likely is not None:
                bits = np.fromiter((xxhash.xxh64_intdigest(term, 42) for term in counted), np.uint64, len(counted)) % np.uint64(FILTER_BITS)
                passed = pa.array((likely[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32) & 1).astype(bool))
                terms, counts = terms.filter(passed), counts.filter(passed)
            same = lambda value: pa.array([value] * len(terms), pa.string())
            yield pa.RecordBatch.from_arrays([same(lang), same(source), terms.cast(pa.string()), counts], names=["lang", "source", "term", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, counted = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                counts = groups.setdefault((lang, source), Counter())
                before = len(counts)
                pieces = _pieces(text.as_py().translate(LETTERS))
                for words in [set().union(*pieces)] if likely is None else pieces:
                    counts.update(words)
                counted += len(counts) - before
                if counted > COUNTED:
                    yield from rows(groups)
                    groups, counted = {}, 0
        yield from rows(groups)

    return count
