"""The source audit against a plain count over all documents. The texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentlens.llm import divergence
from rentlens.llm.divergence import audit, overlap, shares, source_divergence
from rentlens.sources.tables import read_table


def expected(rows, least_docs, top):
    words = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
             for lang, source, text in rows]
    docs, counts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in words:
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        langs[lang].update(found)
    out = set()
    for (lang, source), mine in counts.items():
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(held):
            total = sum(held[t] for t in terms)
            return {t: 1 + 10**9 * (held[t] + 5) // (total + 5 * len(terms)) for t in terms}

        p, q = share(mine), share(langs[lang])
        pairs = [(sum(abs(p[t] - o[t]) for t in terms), other) for (l, other), held in counts.items() if l == lang and other != source for o in [share(held)]]
        telling = [(p[t] - q[t], t) for t in terms if mine[t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, len(pairs)), ("term", telling, top)):
            ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
            out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def test_audit_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 2)
    monkeypatch.setattr(divergence, "SLICE", 3)
    rng = np.random.default_rng(1)
    words = ["Été", "house", "HOUSE", "lane", "日本", "x1y", "a_b", "don't", "İx", "\x00z"]
    rows = [(lang, f"s{i % 7}", " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(120) for lang in ("fr", "en")]
    rows += [(None, None, None), ("fr", None, "été house"), ("fr", "", "lane"), ("de", "only", "rare"), ("fr", "silent", None), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int")
    assert {tuple(r) for r in audit(table, least_docs=5, top=3).collect()} == expected(rows, 5, 3)
    assert audit(table.limit(0)).count() == 0


def test_audit_of_whole_table(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "documents").select("lang", "source", "text").collect()]
    got = source_divergence(spark, odd).collect()
    assert len(got) == len(set(map(tuple, got))) and {tuple(r) for r in got} == expected(rows, 30, 50)


@pytest.mark.parametrize("sizes", [(0, 5), (3, 4000), (700, 900), (1000, 1000)])
def test_overlap(sizes):
    rng = np.random.default_rng(2)
    a, b = (np.unique(rng.integers(0, 5000, size)) for size in sizes)
    in_a, in_b = overlap(a, b, stride=16)
    assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_of_large_counts():
    counts = np.array([0, 7, 10**14, 8 * 10**15], np.int64)
    assert shares(counts, 9 * 10**15).tolist() == [1 + 10**9 * (int(c) + 5) // (9 * 10**15) for c in counts]
