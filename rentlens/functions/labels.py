"""Commune labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five communes the collector covers, by commune code.
SEED_CITY_NAMES = {
    "75056": "Paris",
    "69123": "Lyon",
    "13055": "Marseille",
    "33063": "Bordeaux",
    "42218": "Saint-Étienne",
}


def city_label(code: Column, names: dict[str, str] | None = None) -> Column:
    """Name of a commune code from a small fixed mapping; an unknown code is returned unchanged."""
    mapping = F.create_map(*[F.lit(x) for kv in (names or SEED_CITY_NAMES).items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), code)
