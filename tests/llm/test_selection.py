"""Quality rules and source mixing on small tables. All texts are made up."""

from rentlens.llm.mixing import mix, mixed_documents
from rentlens.llm.quality import QualityLimits, drop_rejected, judge


def test_measures(spark, documents):
    window = "a b c d e f g h"
    rows = [(1, None), (2, " \t\n"), (3, f"{window} x {window}"), (4, "one #two\none #two\n\nthree & 4"), (5, " ".join(map(str, range(25))))]
    got = {r.doc_id: r for r in judge(documents(rows)).collect()}
    assert [got[i].n_words for i, _ in rows] == [0, 0, 17, 7, 25]
    assert [got[i].n_repeat_words for i, _ in rows] == [0, 0, 16, 0, 0]
    assert (got[4].n_symbols, got[4].n_dup_lines, got[4].word_chars) == (3, 1, 21)
    assert [got[i].base_failed for i, _ in rows] == [True, True, True, True, False]
    assert [got[i].kept for i, _ in rows] == [False, False, False, False, True]


def test_documents_of_site_lines_go(spark, documents):
    notice = "the same long notice of the site with enough words to fill most of a document by itself and more"
    rows = [(3 * i, f"{notice} \nown {i}") for i in range(6)] + [(100, " ".join(f"word{i}" for i in range(30)))]
    kept = drop_rejected(documents(rows), QualityLimits(min_words=5, max_documents=4))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 100]
    assert drop_rejected(documents(rows).limit(0)).count() == 0


def test_limit_on_site_lines_grows_with_the_site(spark, documents):
    line = "one line that some of the texts share, whatever the size of the site"
    for size in (40, 400):
        rows = [(3 * i, f"{line}\nown {i}" if i % 20 == 0 else f"a text of its {'o' * i}wn") for i in range(size)]
        assert drop_rejected(documents(rows), QualityLimits(min_words=3, max_documents=1, max_percent=5)).count() == size
        assert drop_rejected(documents(rows), QualityLimits(min_words=3, max_documents=1, max_percent=4)).count() == size - size // 20 + 1


def test_a_document_that_fails_keeps_no_line(spark, documents):
    notice = "the same long notice of the site with enough words to fill most of a document by itself"
    rows = [(0, notice)] + [(3 * i, f"{notice}\nown words of text {i}") for i in range(1, 7)]
    kept = drop_rejected(documents(rows), QualityLimits(min_words=19, max_documents=4))
    assert [r.doc_id for r in kept.collect()] == [3]


def test_short_site_lines_leave_the_kept_texts(spark, documents):
    rows = [(3 * i, f"Share this article\nown words of text {'x' * i}\n\nShare this article") for i in range(7)]
    docs = documents(rows + [(3, rows[1][1])])
    kept = drop_rejected(docs, QualityLimits(min_words=5, max_documents=4))
    assert kept.columns == docs.columns and kept.filter("n_chars <> length(text)").count() == 0
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(
        [rows[0]] + [(i, text.removeprefix("Share this article\n").removesuffix("\nShare this article")) for i, text in rows[1:] + rows[1:2]])


def test_mix_meets_targets_to_the_word(spark, documents):
    rows = [(i, "w " * (10 + i % 7)) for i in range(90)] + [(200, None)]
    got = mix(documents(rows)).toPandas()
    by_source = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((by_source.target - by_source.taken).abs() <= 0.5).all()
    assert (got.taken <= 3 * got["size"]).all() and len(got) == 91
    copies = mixed_documents(documents(rows))
    assert copies.columns == documents(rows).columns
    assert sum(len(r.text.split()) for r in copies.collect()) == got.taken.sum()


def test_excess_of_small_sources_goes_to_the_others(spark, documents):
    docs = documents([(0, "w " * 10), (1, "w " * 500), (2, "w " * 490)])
    targets = {r.source_size: r.target for r in mix(docs).collect()}
    assert targets[10] == 30 and abs(targets[500] - 970 * 2 / 3) < 1e-6 and abs(targets[490] - 970 / 3) < 1e-6
    assert mix(docs.limit(0)).count() == 0
