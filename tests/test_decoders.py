"""Decoders and parsers against plain-Python readings of their rules, over whole tables."""

import math

import pandas as pd
import pytest

import reference_rules as ref
from rentlens.plans import rate_jobs

FOLDERS = ["sf0.01", "odd"]


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_rate_from_pages(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    pages = pd.read_parquet(f"{tables}/rate_snapshots.parquet")
    want = {r.page_id: ref.index_rate(r.status, r.html) for r in pages.itertuples()}
    got = {r.page_id: r.index_rate for r in rate_jobs.extract_index_rate(spark, tables).collect()}
    bad = [(k, got.get(k), want[k]) for k in want if not ref.same_float(got.get(k), want[k])]
    assert not bad, bad[:5]
    assert any(v is not None for v in want.values()) and any(v is None for v in want.values())
