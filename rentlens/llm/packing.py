"""Packing of documents into training sequences of equal length.

Documents longer than a sequence fill whole sequences first. What remains of
each is spread over windows by Karmarkar-Karp differencing: partial partitions
are merged so that the fullest window of one meets the emptiest of the other.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.tokens import tokenizer, tokenizer_file
from rentlens.sources.tables import read_table

#: Documents are packed together until they have so many ids.
GROUP_IDS = 1 << 20
#: Ids left free per window, so that nearly equal windows fit; and the longest piece given to the windows.
SLACK, LONGEST = 16, 512

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` groups of nearly equal sums, by multiway differencing."""
    heap = [(-size, i, [0] * (windows - 1) + [size], [[]] * (windows - 1) + [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, order, other_sums, other_members = heap[0]
        merged = sorted(((a + b, x + y) for a, b, x, y in zip(sums, reversed(other_sums), members, reversed(other_members))),
                        key=lambda window: window[0])
        least = merged[0][0]
        heapq.heapreplace(heap, (least - merged[-1][0], order, [s - least for s, _ in merged], [m for _, m in merged]))
    return heap[0][3] if heap else []


def arrange(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every id of documents of these ``lengths`` once.

    No sequence exceeds ``capacity``. A part of one window's size at most is cut
    off into sequences whose lengths are powers of two, so the rest fills its
    windows but for a few ids each; when a window would still overflow, there is
    one window more.
    """
    sequences, rest = [], []
    for document, length in enumerate(lengths):
        whole = length // capacity * capacity
        sequences += [[(document, start, capacity)] for start in range(0, whole, capacity)]
        rest += [(document, start, min(LONGEST, length - start)) for start in range(whole, length, LONGEST)]
    total = sum(length for *_, length in rest)
    windows = total // capacity
    loose = total - windows * (capacity - SLACK)
    while loose:
        room = min(capacity, 1 << loose.bit_length() - 1)
        loose -= room
        sequence = []
        while room:
            document, start, length = rest.pop()
            taken = min(room, length)
            sequence.append((document, start, taken))
            room -= taken
            if taken < length:
                rest.append((document, start + taken, length - taken))
        sequences.append(sequence)
    sizes = [length for *_, length in rest]
    while rest:
        groups = spread(sizes, windows)
        if max(sum(sizes[i] for i in group) for group in groups) <= capacity:
            return sequences + [[rest[i] for i in group] for group in groups if group]
        windows += 1
    return sequences


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: where it starts, how long it is, and its sequence and offset there.

    Texts are encoded whole and end with ``end_id``; null texts have that id
    alone. Each task packs its documents group by group, so nothing is shuffled
    and a repeated task gives the same rows. Repeated documents are packed as
    often as they come.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        group, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer(tokenizer_path).encode_all(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                group.append((doc_id, ids))
                size += len(ids)
                if size >= GROUP_IDS:
                    sequences = arrange([len(ids) for _, ids in group], capacity)
                    yield _rows(group, sequences, sequence)
                    sequence, group, size = sequence + len(sequences), [], 0
        if group:
            yield _rows(group, arrange([len(ids) for _, ids in group], capacity), sequence)

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4,096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def _rows(group: list[tuple], sequences: list[list[tuple[int, int, int]]], first: int) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for document, start, length in sequence:
            doc_id, ids = group[document]
            rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length].astype("<u4").tobytes()), len(ids), number, offset))
            offset += length
    names = [column.split()[0] for column in _PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)
