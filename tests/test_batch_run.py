"""The set-based hourly run equals running the batches one after another (a plain Python loop)."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from reference_rules import outcome, seismic, summarize

UUID_HEX = set("0123456789abcdefABCDEF")


def half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def is_uuid(s):
    if s is None:
        return False
    if s.startswith("{") and s.endswith("}"):
        s = s[1:-1]
    groups, i = 0, 0
    while i < len(s):
        chunk = s[i:i + 4]
        if len(chunk) < 4 or not set(chunk) <= UUID_HEX:
            return False
        groups, i = groups + 1, i + 4
        if groups < 8 and i < len(s) and s[i] == "-":
            i += 1
    return groups == 8 and i == len(s)


def normalize(s):
    d = s.replace("-", "").replace("{", "").replace("}", "").lower()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def latest_risk(ok, code, end):
    """The risk row the batch ending at ``end`` sees for ``code``: its latest usable reply before then."""
    cand = ok[(ok.code_insee == code) & (ok.fetched_at < end)].sort_values(["fetched_at", "reply_id"])
    return summarize(cand.iloc[-1].body) if len(cand) else None


def test_seismic_reading_matches_rules():
    assert [seismic(v) for v in ["2 (Faible)", " 3 x", 7, "9 x", -1, "2(Faible)", "2.5", 2.0, "", None]] == \
        [2, 3, 5, 5, 0, 0, 0, 0, 0, 0]
