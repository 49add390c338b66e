"""Takes passages out of texts that occurred earlier in the corpus, to the byte.

A run-length index over all strings of ``length`` bytes. Texts are cut into
phrases at places that depend on their content alone, as in the prefix-free
parsing by which run-compressed Burrows-Wheeler transforms of repetitive corpora
are built. All copies of a phrase are one run: equal strings lie side by side in
suffix order, so the index keeps a single entry per run, sampled at its earliest
place, and matches later copies in one step, however long they are. Only where
different phrases share a part are their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from rentlens.llm.columns import unused_name
from rentlens.llm.shingles import mix
from rentlens.session import materialize
from rentlens.sources.tables import read_table

#: Bytes that two phrases must share before their strings are compared.
ANCHOR = 32
#: Bytes parsed at once, phrases that a worker sifts at once, and phrases of one anchor that make it crowded.
CHUNK, UNIT, CROWD = 1 << 18, 1 << 20, 64
#: What a row of the parse is: a phrase, one whose anchor is crowded, the sign of a crowded anchor, or a stretch known to be repeated.
PHRASE, CROWDED, SIGN, REPEATED = range(4)
_STRETCHES = "array<struct<start:long,windows:long>>"


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its text's bytes without repeated passages.

    A byte goes when a string of ``length`` bytes that covers it also starts
    earlier: in a row of smaller doc_id, or before it in the same text. Rows
    without doc_id come last. Texts of equal doc_id come in an order of their
    own; rows equal in doc_id and text are one document and share its result.
    A null text counts as empty. Columns of those names are replaced.
    """
    place, tag = unused_name(docs, "place"), unused_name(docs, "tag")
    text = F.coalesce("text", F.lit(""))
    last = F.lit(1 << 62) + F.xxhash64(text).bitwiseAND(F.lit((1 << 61) - 1))
    keyed = docs.withColumns({place: F.coalesce(F.col("doc_id").cast("long"), last), tag: F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1))})
    texts = keyed.select(F.col(place).alias("doc"), F.col(tag).alias("tag"), text.cast("binary").alias("text"))

    runs = materialize(_matched(texts.withColumn("stretches", F.lit(None).cast(_STRETCHES)), length, min(ANCHOR, length)))
    shared = texts.join(_stretches(runs.filter("NOT repeated")), ["doc", "tag"])
    strings = materialize(_matched(shared, length, length))
    repeated = _stretches(runs.unionByName(strings).filter("repeated")).select(
        F.col("doc").alias("repeats_doc"), F.col("tag").alias("repeats_tag"), F.col("stretches").alias("repeats_at"))
    joined = keyed.join(repeated, (F.col(place) == F.col("repeats_doc")) & (F.col(tag) == F.col("repeats_tag")), "left")
    cut = joined.withColumn("cut", _cutter(length)(text.cast("binary"), F.col("repeats_at")))
    made = ["n_bytes", "n_removed", "n_spans", "kept"]
    return cut.select(*[c for c in docs.columns if c.lower() not in made], *[f"cut.{c}" for c in made])


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that came earlier."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _stretches(found: DataFrame) -> DataFrame:
    """(doc, tag, stretches) from rows of ``_matched``."""
    start = F.col("spot").bitwiseAND(F.lit((1 << 32) - 1))
    return found.groupBy("doc", F.shiftright("spot", 32).alias("tag")).agg(
        F.collect_list(F.struct(start.alias("start"), F.col("windows").cast("long").alias("windows"))).alias("stretches"))


def _matched(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(doc, spot, windows, repeated): runs of strings that start earlier too, or that must be compared one by one.

    ``spot`` holds the text's tag and the start of the first string. Workers
    have already sifted out repeats among their own rows, so a phrase that is
    everywhere costs each of them one row.
    """
    rows = texts.mapInArrow(_parser(length, anchor), "key long, phrase long, doc long, spot long, kind int")
    copies = Window.partitionBy("key", "phrase").orderBy("doc", "spot")
    anchored = Window.partitionBy("key")
    ranked = rows.repartition("key").withColumns({
        "copy": F.rank().over(copies),
        "shared": (F.min("phrase").over(anchored) != F.max("phrase").over(anchored)) | (F.max("kind").over(anchored) == CROWDED)})
    repeated = (F.col("kind") == REPEATED) | (F.col("copy") > 1)
    windows = F.when(F.col("kind") == REPEATED, F.col("phrase")).otherwise(F.col("phrase").bitwiseAND(F.lit(0xFFFF)))
    return ranked.filter((F.col("kind") != SIGN) & (repeated | F.col("shared"))).select(
        "doc", "spot", windows.alias("windows"), repeated.alias("repeated"))


def _hashes(data: np.ndarray, sizes: tuple[int, int]) -> Iterator[np.ndarray]:
    """For each of two sizes, in rising order, a hash of every string of so many bytes."""
    odd, size = np.uint64(0x9E3779B97F4A7C15), 1
    hashed = mix(data.astype(np.uint64) + np.uint64(1))
    for wanted in sizes:
        while size < wanted:
            step = min(size, wanted - size)
            hashed = mix(hashed[:-step] * odd + hashed[step:])
            size += step
        yield hashed


def phrases(stretches: list[tuple[bytes, int, int]], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(anchor, phrase, doc, spot) of every phrase in stretches of (bytes, doc, spot), each at least ``length`` long.

    The anchor of a string is its part of ``anchor`` bytes with the lowest hash,
    the first on a tie. Neighbouring strings with one anchor form a phrase. The
    low 16 bits of ``phrase`` are the number of its strings, the others a hash;
    they are 0 where the anchor is the whole string and says it all.
    """
    data = np.frombuffer(b"".join(s[0] for s in stretches), np.uint8)
    sizes = np.array([len(s[0]) for s in stretches])
    short, full = _hashes(data, (anchor, length))
    mask = np.uint64((1 << int(len(data)).bit_length()) - 1)
    lowest, span = (short & ~mask) | np.arange(len(short), dtype=np.uint64), 1
    while span < length - anchor + 1:
        step = min(span, length - anchor + 1 - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = offset + np.repeat(np.cumsum(sizes) - sizes, windows)
    anchored = (lowest[at] & mask).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchored[1:] != anchored[:-1]) | (of[1:] != of[:-1])))
    last = np.append(first[1:], len(of)) - 1
    phrase = (last - first + 1).astype(np.uint64)
    if anchor < length:
        phrase |= mix(full[at[first]] + mix(full[at[last]])) & ~np.uint64(0xFFFF)
    doc, spot = (np.array([s[i] for s in stretches], np.int64)[of[first]] for i in (1, 2))
    return short[anchored[first]].view(np.int64), phrase.view(np.int64), doc, spot + offset[first]


def _parser(length: int, anchor: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
        for batch in batches:
            docs, tags, stretches = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for doc, tag, text, chosen in zip(docs, tags, batch.column(2), stretches):
                text = text.as_py()
                for part in [{"start": 0, "windows": len(text) - length + 1}] if chosen is None else chosen:
                    end = part["start"] + part["windows"]
                    for start in range(part["start"], end, CHUNK):
                        yield text[start:min(start + CHUNK, end) + length - 1], doc, (tag << 32) + start

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size, unit, count = [], 0, [], 0
        for stretch in cut(batches):
            some.append(stretch)
            size += len(stretch[0])
            if size >= CHUNK:
                unit.append(phrases(some, length, anchor))
                count += len(unit[-1][0])
                some, size = [], 0
            if count >= UNIT:
                yield _sifted(unit, CROWD)
                unit, count = [], 0
        if some:
            unit.append(phrases(some, length, anchor))
        if unit:
            yield _sifted(unit, CROWD)

    return parse


def _sifted(unit: list[tuple[np.ndarray, ...]], crowd: int) -> pa.RecordBatch:
    """Rows of the parse: the earliest copy of each phrase, and the stretches that the other copies cover."""
    columns = [np.concatenate(c) for c in zip(*unit)]
    anchor, phrase, doc, spot = (c[np.lexsort(columns[::-1])] for c in columns)
    changed = lambda *values: np.append(True, np.any([v[1:] != v[:-1] for v in values], axis=0))
    new = changed(anchor, phrase)
    again = ~new & changed(doc, spot)

    by_place = np.lexsort((spot[again], doc[again]))
    windows, where, start = ((c[again])[by_place] for c in (phrase & 0xFFFF, doc, spot))
    edge = np.flatnonzero(np.append(True, (where[1:] != where[:-1]) | (start[1:] != start[:-1] + windows[:-1]))[:len(where)])
    where, start, windows = where[edge], start[edge], np.add.reduceat(windows, edge) if len(edge) else windows

    anchor, phrase, doc, spot = (c[new] for c in (anchor, phrase, doc, spot))
    group = np.cumsum(changed(anchor)) - 1
    crowded = np.bincount(group)[group] >= crowd
    sign = np.unique(anchor[crowded])
    key = np.where(crowded, mix((anchor + phrase).view(np.uint64)).view(np.int64), anchor)
    rows = [(key, phrase, doc, spot, np.where(crowded, CROWDED, PHRASE)),
            (sign, np.full(len(sign), -1), *[np.zeros(len(sign), np.int64)] * 2, np.full(len(sign), SIGN)),
            (mix((where ^ start).view(np.uint64)).view(np.int64), windows, where, start, np.full(len(where), REPEATED))]
    key, phrase, doc, spot, kind = (np.concatenate(c) for c in zip(*rows))
    return pa.RecordBatch.from_arrays([*map(pa.array, (key, phrase, doc, spot)), pa.array(kind, pa.int32())], names=["key", "phrase", "doc", "spot", "kind"])


def _cutter(length: int) -> Column:
    kept = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")

    def cut(text: bytes, stretches) -> tuple:
        spans = []
        for start, end in sorted((s["start"], s["start"] + s["windows"] + length - 1) for s in (() if stretches is None else stretches)):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        edges = [0, *(place for span in spans for place in span), len(text)]
        left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text
        return len(text), len(text) - len(left), len(spans), left

    @F.pandas_udf(kept)
    def cut_all(texts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, s) for t, s in zip(texts, stretches)], columns=kept.names)

    return cut_all
