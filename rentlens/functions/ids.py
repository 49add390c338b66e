"""Listing identifiers: UUID validation and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32 hex digits in any case, an optional hyphen after any group of four digits
# but the last, optionally inside one pair of braces (the UUID input format of
# the warehouse's UUID column).
_GROUPS = "[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
UUID_PATTERN = f"^(?:{_GROUPS}|\\{{{_GROUPS}\\}})$"


def is_uuid(c: Column) -> Column:
    """True iff the text is a UUID the fact table accepts; null input gives false."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def normalize_uuid(c: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid UUID, else null."""
    digits = F.lower(F.regexp_replace(c, "[-{}]", ""))
    canonical = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(is_uuid(c), canonical)
