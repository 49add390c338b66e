"""Rounding money to cents.

Two behaviours are in use:

* ``half_up``: halves away from zero, applied to the shortest decimal form of
  the double (what Spark's ``round`` does). The scoring job uses it.
* ``half_even_exact``: the cent nearest the exact binary value, exact ties to
  even (what Python's ``round`` does). The rate collector and the second
  scoring path use it. ``format_number`` rounds this way, so the value is
  formatted and read back, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, scale: int = 2) -> Column:
    return F.round(c, scale)


def round_half_even_exact(c: Column, scale: int = 2) -> Column:
    text = F.regexp_replace(F.format_number(c, scale), ",", "")
    return F.when(F.isnan(c), c).otherwise(text.try_cast("double"))


def round_money(c: Column, mode: str = "half_up", scale: int = 2) -> Column:
    if mode == "half_up":
        return round_half_up(c, scale)
    if mode == "half_even_exact":
        return round_half_even_exact(c, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")
