"""Near duplicates and repeated lines against plain versions over all pairs and all lines. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rentlens.llm.near_duplicates import Likeness, find_groups, keep_one_of_each, possibly_among
from rentlens.llm.repeated_lines import drop_repeated_lines, without_repeated_lines


def _shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(rows, width, percent):
    """Smallest doc_id per row over links between all pairs."""
    sets = [_shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group]


@pytest.mark.parametrize("width, percent, block", [(3, 85, 2048), (5, 80, 4)])
def test_groups_equal_those_of_all_pairs(spark, documents, width, percent, block):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    base = [draw.choice(words) for _ in range(120)]
    texts = [None, "", " \n", "Two words", "two  WORDS", " ".join(base * 40)]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(120)] = draw.choice(words)
        texts += [" ".join(copy), " ".join(draw.choice(words) for _ in range(30))]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in find_groups(documents(rows), Likeness(width, percent, block=block)).collect()}
    assert [got[i].component_id for i, _ in rows] == _groups(rows, width, percent)
    assert [got[i].n_shingles for i, _ in rows] == [len(_shingles(text, width)) for text in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_of_each_group_stays_whole(spark, documents):
    docs = documents([(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (None, "other words here")])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.kept) for r in kept.collect()} == {(1, "a b c d e f", "mine"), (2, None, "mine"), (None, "other words here", "mine")}
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_stay_without_ids_of_their_own(spark, documents):
    texts = ["one text of some words", "another text, quite unlike it", "a third one without any likeness"]
    rows = [(i, text) for i in (None, 5) for text in texts[:2]] + [(None, texts[2]), (None, texts[2]), (7, None), (None, "")]
    kept = keep_one_of_each(documents(rows)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        [("5", texts[0]), ("5", texts[1]), ("None", texts[2]), ("7", "None"), ("None", "")])


def test_lines_stay_in_their_last_document_only(spark, documents):
    line, other = "This notice is long enough to be looked at.", "This one is long as well, but it is rare here."
    rows = [(i, f"text {i}\n {line.upper() if i % 2 else line}\t\n{other if i < 4 else ''}") for i in range(9)]
    rows += [(20, None), (21, ""), (22, "\n".join(["short line"] * 3))]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(rows)).collect()}
    assert [got[i].n_dropped for i, _ in rows] == [1] * 8 + [0] * 4
    assert got[8].text == rows[8][1] and got[0].text == f"text 0\n{other}" and got[5].text == "text 5\n"
    assert (got[20].text, got[20].n_lines, got[22].n_lines) == ("", 1, 3)
    result = without_repeated_lines(documents(rows))
    assert result.columns == documents(rows).columns and result.filter("n_chars <> length(text)").count() == 0
    assert drop_repeated_lines(documents([(1, "x")]).limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(spark, documents):
    line = "This notice is long enough to be looked at."
    assert {r.n_dropped for r in drop_repeated_lines(documents([(1, line)] * 6)).collect()} == {0}


def test_rows_that_no_join_needs_are_left_out_before_it(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("text_key"))
    left = possibly_among(rows, "text_key", rows.filter("doc_id % 50 = 0").select(F.col("text_key").alias("wanted")))
    assert left.columns == rows.columns
    assert left.filter("doc_id % 50 = 0").count() == 400 and left.count() < 440
    assert possibly_among(rows, "text_key", rows.select("text_key").limit(0)).count() == 0
