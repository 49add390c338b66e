"""Small helpers for operators that pass a caller's own columns through."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names differ by more than case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same_columns(df: DataFrame, changed: dict) -> list:
    """The columns of ``df`` in their order, those named in ``changed`` with their new expression."""
    return [changed[c].alias(c) if c in changed else df[f"`{c}`"] for c in df.columns]
