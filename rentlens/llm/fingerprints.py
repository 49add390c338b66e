"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the ``size`` smallest shingle hashes of a text. Fingerprints of
parts merge into that of the whole, and two of them estimate how alike their
texts are, how much of one the other contains, and how many shingles each has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from rentlens.llm.shingles import shingle_set

WIDTH, SIZE = 5, 128


def sketch(text: str | None, width: int = WIDTH, size: int = SIZE) -> np.ndarray:
    """The smallest shingle hashes of a text, sorted; empty for a text without words."""
    return shingle_set(text, width)[:size]


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of all parts together."""
    return np.unique(np.concatenate(sketches))[:size]


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """How many distinct shingles the text has: exact below ``size``, else estimated from the largest hash kept."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[size - 1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Share of common shingles, from 0 to 1. Two texts without words are alike."""
    union = merge(a, b, size=size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Share of a's shingles that b has as well, from 0 to 1."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size=size), size)
    return min(1.0, common / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column as a string. Null counts as empty; equal texts have equal fingerprints."""
    return _fingerprint(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated resemblance of the texts behind two fingerprint columns."""
    return _likeness(a, b)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how near each text is to that version and to its neighbour.

    Takes (doc_id, text, edited, next_text) and returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null texts count as empty. Rows keep their ids, also null or repeated ones.
    All texts of a row are read in one pass, one at a time, so a worker holds no
    more than the batch it was sent.
    """
    text, edited, following = (F.coalesce(c, F.lit("")) for c in ("text", "edited", "next_text"))
    texts = docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
                        text.alias("text"), edited.alias("edited"), following.alias("next_text"))
    made = T.StructType.fromDDL("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return texts.mapInArrow(_compared, T.StructType([*texts.schema.fields[:3], *made.fields]))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Neighbours mostly follow each other, so the next text's sketch is that of the next row.
    known = lru_cache(maxsize=2)(sketch)
    for batch in batches:
        rows = []
        for text, edited, following in zip(*(batch.column(name) for name in ("text", "edited", "next_text"))):
            own, changed, neighbour = known(text.as_py()), sketch(edited.as_py()), known(following.as_py())
            rows.append((to_text(own), to_text(changed), resemblance(own, changed), resemblance(own, neighbour)))
        prints = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.string(), pa.float64(), pa.float64()))]
        if rows:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *prints],
                                             names=[*batch.schema.names[:3], "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


@F.pandas_udf(T.StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: to_text(sketch(text)))


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    read = lru_cache(maxsize=8)(from_text)
    return pd.Series([resemblance(read(a), read(b)) for a, b in zip(left, right)], dtype="float64")
