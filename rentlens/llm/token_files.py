"""Token-id files: documents in ascending order, their ids packed with Simple-8b.

A file row is a block of whole documents. Each document starts on a word of its
own, and the block lists where, so one document can be read without the others
and a block is decoded with array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rentlens.llm import simple8b
from rentlens.llm.tokens import tokenizer, tokenizer_file
from rentlens.session import run_folder
from rentlens.sources.tables import read_table

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18

_BLOCK = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                    ("word_ends", pa.list_(pa.int64())), ("words", pa.binary()),
                    ("escape_documents", pa.list_(pa.int64())), ("escape_positions", pa.list_(pa.int64())), ("escaped", pa.list_(pa.int64()))])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every whole text, followed by ``end_id``, in ascending doc_id order.

    A null or empty text has the end id alone. Rows without doc_id come first;
    rows of one doc_id keep no set order among each other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, rows, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer(tokenizer_path).encode_all(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                rows.append((doc_id, ids))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield _block(part, block, rows)
                    block, rows, size = block + 1, [], 0
        if rows:
            yield _block(part, block, rows)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part long, block long, doc_ids array<long>, n_tokens array<long>, word_ends array<long>, words binary, "
                         "escape_documents array<long>, escape_positions array<long>, escaped array<long>")
     .write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the files."""
    blocks = spark.read.parquet(folder)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", size.alias("size"))
    # Running totals in two steps: over the parts, then over the blocks of each part.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("part", (F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).alias("part_start"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size")
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))
    read = blocks.mapInArrow(_checksums, "part long, block long, doc_id long, before long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token-id files, read them back and say where each document lies."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder)


def block_documents(block: dict) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of every document in one row of a token-id file."""
    words = np.frombuffer(block["words"], "<u8")
    documents, positions, escaped = (np.array(block[c], np.int64) for c in ("escape_documents", "escape_positions", "escaped"))
    # Each document begins with a word of its own, so all words are decoded together and the slots it left free are passed over.
    slots = np.cumsum(simple8b.COUNTS[(words >> np.uint64(60)).astype(np.int64)])
    starts = np.append(0, slots)[[0, *block["word_ends"][:-1]]]
    values = simple8b.decode(words, int(slots[-1]), starts[documents] + positions, escaped.view(np.uint64))
    for doc_id, count, start in zip(block["doc_ids"], block["n_tokens"], starts.tolist()):
        yield doc_id, values[start:start + count]


def _block(part: int, block: int, rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, ids = zip(*rows)
    counts = [len(of_document) for of_document in ids]
    words, positions, escaped = zip(*simple8b.encode_all(ids))
    documents = np.repeat(np.arange(len(rows)), [len(p) for p in positions])
    row = (part, block, doc_ids, counts, np.cumsum([len(w) for w in words]), np.concatenate(words).astype("<u8").tobytes(),
           documents, np.concatenate(positions), np.concatenate(escaped).view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _BLOCK)], schema=_BLOCK)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            rows, before = [], 0
            for doc_id, ids in block_documents(block):
                rows.append((block["part"], block["block"], doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             names=["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"])
