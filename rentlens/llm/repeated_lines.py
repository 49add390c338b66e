"""Removal of lines that many documents repeat, such as licence texts and site notices.

Only hashes of lines travel: they are range-partitioned, sorted by document and
streamed once. What comes back per document is a compressed bitmap of the lines
to keep, which is applied where the text is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rentlens.llm.columns import same_columns, unused_name
from rentlens.session import materialize
from rentlens.sources.tables import read_table

SPACE = b" \t\n\x0b\x0c\r"
#: Lines whose holders are sorted out in memory before anything is shuffled.
CHUNK_LINES = 200_000


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; n_lines (before) and n_dropped are added.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters in at least ``min_documents``
    documents lose all their lines except those in the largest doc_id that
    holds them. A null text counts as one empty line and becomes empty. Rows of
    one doc_id count as one document, rows without doc_id as one that comes
    before all others. Columns named n_lines or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    holder, text_key = F.coalesce(docs["doc_id"], F.lit(-2**63).cast("long")), F.xxhash64(docs["text"])
    found = materialize(docs.select(holder.alias("holder"), text_key.alias("text_key"), "text").mapInArrow(
        _holders(min_chars, min_documents),
        "line_key binary, holder long, text_key long, positions array<int>, others int"))
    undecided = (found.filter("line_key is not null").repartitionByRange("line_key")
                 .sortWithinPartitions("line_key", F.desc("holder")))
    dropped = undecided.mapInArrow(_all_but_last(min_documents), "holder long, text_key long, positions array<int>").unionByName(
        found.filter("line_key is null").select("holder", "text_key", "positions"))
    bitmaps = (dropped.groupBy("holder", "text_key").agg(F.flatten(F.collect_list("positions")).alias("positions"))
               .select("holder", "text_key", _keep_bitmap("positions").alias("keep")))
    held = docs.join(bitmaps, (holder == bitmaps["holder"]) & (text_key == bitmaps["text_key"]), "left")
    kept = unused_name(docs, "kept_lines")
    applied = held.select(*[docs[f"`{c}`"] for c in docs.columns], _kept_lines(docs["text"], bitmaps["keep"]).alias(kept))
    return applied.select(*same_columns(docs, {"text": F.col(f"{kept}.text")}), f"{kept}.n_lines", f"{kept}.n_dropped")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, text and n_chars changed to what remains."""
    result = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.char_length("text").cast("long"))
    return result.select(*[f"`{c}`" for c in docs.columns])


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and the SHA-256 of the text that remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _holders(min_chars: int, min_documents: int):
    """Long lines by key. Where one chunk alone shows a line to be repeated, only its last holder stays undecided.

    Decided rows have no line_key; ``others`` counts the documents decided on
    behalf of an undecided row. So a line that a third of all documents hold
    still sends few rows per chunk through the shuffle.
    """
    schema = pa.schema([("line_key", pa.binary()), ("holder", pa.int64()), ("text_key", pa.int64()),
                        ("positions", pa.list_(pa.int32())), ("others", pa.int32())])

    def rows_of(chunk: dict) -> pa.RecordBatch:
        rows = []
        for key, holders in chunk.items():
            ids = {holder for holder, _ in holders}
            last = max(ids)
            decided = len(ids) >= min_documents
            for (holder, text_key), positions in holders.items():
                if decided and holder != last:
                    rows.append((None, holder, text_key, positions, 0))
                else:
                    rows.append((key, holder, text_key, positions, len(ids) - 1 if decided else 0))
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, count = {}, 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for holder, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                for position, line in enumerate((text.as_py() or b"").split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars and len(line.decode()) >= min_chars:
                        holders = chunk.setdefault(xxhash.xxh3_128_digest(line.lower()), {})
                        holders.setdefault((holder, text_key), []).append(position)
                        count += 1
                if count >= CHUNK_LINES:
                    yield rows_of(chunk)
                    chunk, count = {}, 0
        if chunk:
            yield rows_of(chunk)

    return find


def _all_but_last(min_documents: int):
    """Of rows sorted by line and falling holder: those of repeated lines, without each line's first holder."""
    schema = pa.schema([("holder", pa.int64()), ("text_key", pa.int64()), ("positions", pa.list_(pa.int32()))])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = top = before = None
        documents, waiting = 0, []
        for batch in batches:
            dropped = []
            for key, holder, text_key, positions, others in zip(*(column.to_pylist() for column in batch.columns)):
                if key != line:
                    line, top, before, documents, waiting = key, holder, None, 0, []
                documents += others + (holder != before)
                before = holder
                if holder != top:
                    waiting.append((holder, text_key, positions))
                if documents >= min_documents:
                    dropped += waiting
                    waiting = []
            if dropped:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in dropped], field.type) for i, field in enumerate(schema)], schema=schema)

    return stream


@F.pandas_udf(T.BinaryType())
def _keep_bitmap(positions: pd.Series) -> pd.Series:
    """One bit per line, 0 where it is dropped, in whole bytes up to the last dropped line; compressed."""
    def bitmap(dropped: np.ndarray) -> bytes:
        keep = np.ones((dropped.max() // 8 + 1) * 8, np.uint8)
        keep[dropped] = 0
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return positions.map(bitmap)


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    def kept(text: str | None, bitmap: bytes | None) -> tuple[str, int, int]:
        lines = (text or "").split("\n")
        if bitmap is None:
            return text or "", len(lines), 0
        gone = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)] == 0)
        dropped = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(lines) if i not in dropped), len(lines), len(dropped)

    return pd.DataFrame([kept(*pair) for pair in zip(texts, bitmaps)], columns=["text", "n_lines", "n_dropped"])
