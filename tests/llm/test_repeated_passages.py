"""Removal of repeated passages against a plain search of every string. The texts are made up."""

import random

import pytest

from rentlens.llm import repeated_passages
from rentlens.llm.repeated_passages import without_repeats
from rentlens.sources.tables import read_table


def expected(texts, length):
    """(bytes, removed, spans, kept) per text, in order, from a set of all earlier strings."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, b"\x00" + gone))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def made_up_texts(seed):
    rnd = random.Random(seed)
    passages = ["".join(rnd.choices("abcdeé ", k=rnd.randint(15, 90))) for _ in range(8)]
    texts = ["".join(rnd.choice([rnd.choice(passages), "".join(rnd.choices("ab日c", k=rnd.randint(1, 40)))]) for _ in range(rnd.randint(0, 12)))
             for _ in range(150)]
    return texts + ["", None, "a" * 400, "ab" * 150, texts[3], texts[3] + "x", passages[0] * 9]


@pytest.mark.parametrize("length, chunk, unit, crowd", [(20, 1 << 18, 1 << 20, 64), (20, 50, 40, 2), (33, 64, 100, 3), (1, 30, 50, 2)])
def test_removal(spark, monkeypatch, length, chunk, unit, crowd):
    for name, value in (("ANCHOR", 8), ("CHUNK", chunk), ("UNIT", unit), ("CROWD", crowd)):
        monkeypatch.setattr(repeated_passages, name, value)
    texts = made_up_texts(length)
    rows = [(7 * i - 300, text, "mine", "mine") for i, text in enumerate(texts)]
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, kept string, place string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(shuffled, length).collect()}
    for row, wanted in zip(rows, expected([(t or "").encode() for t in texts], length)):
        assert got[row[0]] == wanted


def test_rows_without_an_id_of_their_own(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(None, text), (1, text), (1, text), (2, text + "!"), (2, "another text altogether")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_bytes, r.n_removed) for r in without_repeats(docs, 20).collect())
    assert got == [(1, 43, 0), (1, 43, 0), (2, 23, 0), (2, 44, 43), (9, 43, 43)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_removal_in_whole_table(spark, odd):
    docs = read_table(spark, odd, "documents")
    ordered = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("doc_id")
    rows = [(r.doc_id, (r.text or "").encode()) for r in ordered.collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(ordered).collect()}
    assert got == {doc_id: wanted for (doc_id, _), wanted in zip(rows, expected([t for _, t in rows], 100))}


def test_strings_compared_one_by_one_carry_a_single_hash():
    anchor, phrase, doc, spot = repeated_passages.phrases([(b"made up for this test, made up", 1, 0)], 7, 7)
    assert len(set(anchor.tolist())) == 23 and set(phrase.tolist()) == {1} and spot.tolist() == list(range(24))
