"""Token files, packing, fingerprints, archive, page text and surrogates. All texts and personal data are made up."""

import base64
import hashlib
import itertools
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.llm import fingerprints, simple8b
from rentlens.llm.packing import arrange, pack
from rentlens.llm.page_text import extract_main_text, text_at
from rentlens.llm.surrogates import NAMES, find_entities, replace_private, surrogate
from rentlens.llm.token_files import read_token_files, write_token_files
from rentlens.llm.tokens import WordwiseTokenizer, tokenizer_file
from rentlens.llm.warc import archive_index, read_records, write_archive

TEXTS = [None, "", "One two, one two.\nThree  four", " lead", "trail\n", "é ü <|endoftext|> x", "word " * 9000,
         "İ! don't, e\u0301. \u0958! End.\nNext: (x) 1. a's?"]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    words, positions, escaped = simple8b.encode(values)
    assert (simple8b.decode(words, len(values), positions, escaped) == values).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_ids_equal_those_of_the_whole_text(name):
    whole, wordwise = Tokenizer.from_file(tokenizer_file(name)), WordwiseTokenizer(tokenizer_file(name))
    for text in filter(None, TEXTS):
        assert wordwise.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_the_splitting_of_texts(name, monkeypatch):
    whole, wordwise = Tokenizer.from_file(tokenizer_file(name)), WordwiseTokenizer(tokenizer_file(name))
    text = "Words of Latin lettérs go\nstraight to the merges, Words too."
    monkeypatch.setattr(wordwise, "_encode", lambda piece: whole.encode(piece, add_special_tokens=False).ids if len(piece) == 1 else pytest.fail(piece))
    assert wordwise.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_same_ids(name):
    whole, wordwise = Tokenizer.from_file(tokenizer_file(name)), WordwiseTokenizer(tokenizer_file(name))
    texts = ["mots, été*** Àé\u00ad ïà.&&& x<|endoftext|>. don't#", "été mots.%%% ,$$$ mots été*** 12*", None, "new,\nmots, Àé$ ïà"]
    for lot in (texts, texts[::-1], texts[:1]):
        for text, ids in zip(lot, wordwise.encode_all(pa.array(lot)), strict=True):
            assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_take_little_memory():
    wordwise = WordwiseTokenizer(tokenizer_file("word_bpe_49k.json"))
    wordwise.encode("The first text")
    # Words made up for the test: all different, of four letters each.
    words = ["".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=4)]
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        wordwise.encode(" ".join(words))
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 60 * len(words)


def test_token_files_keep_every_id_in_order(spark, documents, scratch):
    path, rows = tokenizer_file("byte_bpe_50k.json"), list(enumerate(TEXTS))
    write_token_files(documents(rows[::-1]), f"{scratch}/tokens", path, end_id=0)
    whole, start = Tokenizer.from_file(path), 0
    for row in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = np.array([*whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@given(st.lists(st.integers(1, 300), max_size=60))
def test_sequences_hold_every_id_once(lengths):
    sequences = arrange(lengths, 64)
    assert all(0 < sum(length for *_, length in sequence) <= 64 for sequence in sequences)
    held = sorted((d, s + i) for sequence in sequences for d, s, length in sequence for i in range(length))
    assert held == [(d, i) for d, length in enumerate(lengths) for i in range(length)]


def test_pack(spark, documents):
    pieces = pack(documents(list(enumerate(TEXTS))), tokenizer_file("word_bpe_49k.json"), end_id=2).toPandas()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()


def test_fingerprints_estimate_likeness():
    a, b = " ".join(map(str, range(4000))), " ".join(map(str, range(2000, 6000)))
    x, y = fingerprints.sketch(a), fingerprints.sketch(b)
    assert abs(fingerprints.resemblance(x, y) - 1 / 3) < 0.15 and abs(fingerprints.containment(x, y) - 0.5) < 0.2
    assert abs(fingerprints.distinct_shingles(x) / 3996 - 1) < 0.3
    assert (fingerprints.from_text(fingerprints.to_text(x)) == x).all()
    assert fingerprints.resemblance(fingerprints.sketch(None), fingerprints.sketch("")) == 1.0


def test_versions_are_compared_in_one_pass(spark, capsys):
    rows = [(1, "a b c d e f", "a b c d e x", "other words"), (2, None, "", None)]
    found = fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string"))
    found.explain()
    assert capsys.readouterr().out.count("Arrow") == 1
    first, second = found.orderBy("doc_id").collect()
    assert (first.n_chars, first.near_edited, first.near_next) == (11, 1 / 3, 0.0)
    assert first.fingerprint == fingerprints.to_text(fingerprints.sketch(rows[0][1])) != first.edited_fingerprint
    assert (second.n_chars, second.fingerprint, second.near_edited, second.near_next) == (0, "", 1.0, 1.0)


def test_archive_gives_back_every_record(spark, scratch):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/4", ""), (5, "http://b", "x")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.page_id: r for r in archive_index(spark, f"{scratch}/warc").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id].payload_bytes == len(payload)
    record = bytes(read_records(spark, f"{scratch}/warc").filter("page_id = 5").first().record)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"Content-Length: 1\r\n\r\nx\r\n\r\n")
    assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record)
    revisit = bytes(read_records(spark, f"{scratch}/warc").filter("page_id = 2").first().record)
    assert b"WARC-Type: revisit\r\n" in revisit and revisit.endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_archive_index_equals_a_plain_pass_over_all_pages(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    pages = pages.unionByName(pages.limit(40).withColumn("page_id", F.col("page_id") + 1_000_000))
    write_archive(pages, f"{scratch}/warc_pages")
    first, want = {}, set()
    for row in sorted(pages.collect(), key=lambda r: r.page_id):
        payload = (row.html or "").encode()
        known = first.setdefault(payload, row.page_id)
        want.add((row.page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  *(("response", None) if known == row.page_id else ("revisit", known))))
    assert {tuple(r) for r in archive_index(spark, f"{scratch}/warc_pages").collect()} == want


def test_a_payload_changed_in_storage_is_noticed(spark, scratch):
    whole, damaged = f"{scratch}/warc_whole", f"{scratch}/warc_damaged"
    write_archive(spark.createDataFrame([(1, "http://a/1", "text")], "page_id long, url string, html string"), whole)
    spark.read.parquet(f"{whole}/headers").write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{whole}/payloads").withColumn("payload", F.lit("tex_").cast("binary")).write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="stored payload differs"):
        read_records(spark, damaged).collect()


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><header>Site</header><nav>menu</nav>"
            "<div class='post-{0}'><h1>Head &amp; line</h1><p>First   text of the page<br>goes on<p>Second &lt;one&gt;</div>"
            "<div class='cookie-notice'>We use cookies</div><div id=comments><p>Nice!</p></div><form>Mail</form><footer>end</footer>")
    rows = [(1, "http://a.example/1", page.format(1)), (2, "http://a.example/2", page.format(22)), (3, None, None), (4, "http://b.example", "plain")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line\nFirst text of the page goes on\nSecond <one>"
    assert got == {1: text, 2: text, 3: "", 4: "plain"}


def test_short_parts_of_an_article_are_read(spark):
    page = ("<body><div>My site</div><article><h1>Headline {0}</h1><p class=by>By Ann</p><div class=body>" + "<p>A long sentence of article {0}, one of many.</p>" * 30
            + "</div><div>The end {0}.</div></article><div>All rights reserved</div></body>")
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(4)] + [(9, "http://site.example/0?again", page.format(0))]
    rows[3] = (3, rows[3][1], rows[3][2].replace("By Ann", "By Bo"))
    rows[2] = (2, rows[2][1], rows[2][2].replace("By Ann", "By Cy"))
    got = {r.page_id: r.text.split("\n") for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, by in ((0, "Ann"), (1, "Ann"), (2, "Cy"), (3, "Bo")):
        assert got[i] == [f"Headline {i}", f"By {by}", *[f"A long sentence of article {i}, one of many."] * 30, f"The end {i}."]
    assert got[9] == got[0]


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><nav>menu</nav><div>{}</div>",
    "<body class=sidebar><article class='post has-comments'>{}</article><div class='site-footer'>end</div>",
    "<div id='content-sidebar-wrap'><div>{}</div><div class='widget-area'>more</div></div>",
    "<body><form action='/'><nav><a href='/'>a menu of many links, longer than all of the text on the page itself</a></nav><div>{}</div></form>",
    "<html><head><meta charset='utf-8'><title>t</title><body><div>{}</div></body></html>",
    "<html><head><title>t</title><p>{}",
    "<div class='widget'><div>{}</div></div><div class=share>Share</div>",
    "<div>{}</div><div id='comments'><p>A comment that is longer than the text above it, as they often are on such pages.</div>",
    "<div class='reply'>{}</div><footer>end</footer>",
])
def test_elements_around_the_main_text_are_read(page):
    text = "The text of the page, in a sentence or two."
    assert text_at(page.format(text), None) == text


def test_articles_split_over_containers_are_read_whole(spark):
    parts = ["A lead of one sentence, short beside the rest.", "The first part of the article. " * 8, "The second and longer part. " * 14]
    pages = ["<div>My site</div><article><section id=intro>{}</section><section id=body>{}</section><section id=end>{}</section></article>",
             "<div class=post><div class=lead>{}</div><div class=body><p>{}<p>{}</div></div><div>2020</div>",
             "<article><section><div class=a>{}</div></section><section><div class=b>{}</div><div class=c><div>{}</div></div></section></article>"]
    rows = [(10 * i + j, f"http://{i}.example/{j}", page.format(*[f"{j}: {part}" for part in parts])) for i, page in enumerate(pages) for j in range(3)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 9
    assert all(r.text == "\n".join(f"{r.page_id % 10}: {part.strip()}" for part in parts) for r in got)


def test_surrogates(spark, documents):
    mail, card = "jane.roe@mail.example.com", "4111 1111 1111 1111"
    rows = [(1, f"Write to {mail} or {card}"), (2, f"Again {mail.upper()}, from 10.1.2.3"), (3, "Nothing private: 12 eggs."), (4, None)]
    got = {r.doc_id: r for r in replace_private(documents(rows), b"key").collect()}
    assert [got[i].n_replaced for i in (1, 2, 3, 4)] == [2, 2, 0, 0]
    assert got[3].text == rows[2][1] and got[4].text is None and got[1].kept == "mine"
    assert "roe" not in got[1].text and card not in got[1].text and "10.1.2.3" not in got[2].text
    assert got[1].text.split()[2] == got[2].text.split()[1].strip(",").lower()


def test_every_mention_of_a_name_is_replaced(spark, documents):
    text = "SMITH came late. Mr John Smith sat down; Smith's hat fell. John laughed, and the smith of Smithfield too."
    row = replace_private(documents([(1, text)]), b"key").first()
    words = row.text.replace("'", " ").split()
    assert row.n_replaced == 5 and not {"SMITH", "Smith", "John"} & set(words) and row.text.endswith("the smith of Smithfield too.")
    assert words[0] == words[5].upper() and words[5] == words[8] and words[4] == words[12]


@pytest.mark.parametrize("phone", [
    "06 12 34 56 78", "0612345678", "06.12.34.56.78", "555 123 4567", "(555) 123-4567", "020 7946 0958", "07700 900123", "030/1234567",
    "(020) 7946 0958", "+33 6 12 34 56 78", "+33612345678"])
def test_phone_formats(phone):
    """All numbers are made up."""
    text = f"Call {phone}, please"
    assert [(text[start:end], kind) for start, end, kind, _ in find_entities(text)] == [(phone, "phone")]


@pytest.mark.parametrize("text", ["on 01.02.2024 12:30", "from 2024-01-02 to 2024-03-04", "about 612 345 678 people", "pi is 3.1415926535", "1 234 5678"])
def test_other_numbers_stay(text):
    assert find_entities(text) == []


@pytest.mark.parametrize("code, forms", [
    ("33", ["+33612345678", "+33 612345678", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78"]),
    ("1", ["+15551234567", "+1 555 123 4567", "+1 (555) 123-4567", "555-123-4567", "(555) 123 4567"]),
    ("0", ["0612345678", "06 12 34 56 78", "06.12.34.56.78"]),
])
def test_a_phone_number_has_one_surrogate_in_all_forms(code, forms):
    """All numbers are made up."""
    made = set()
    for form in forms:
        (_, _, kind, value), = find_entities(form)
        new = surrogate(b"key", kind, value, form)
        assert new != form and re.sub(r"\d", "", new.replace("(0)", "")) == re.sub(r"\d", "", form.replace("(0)", ""))
        made.add(re.sub(r"\D", "", new.replace("(0)", ""))[-9:])
        assert new[0] != "+" or new[1:].startswith(code)
    assert len(made) == 1


def test_short_names_have_distinct_surrogates(spark, documents):
    """More names of two letters than half of all that can be drawn, and more given names than the lists hold."""
    surnames = [a + b for a in "BCDFGHJKLMNPRSTVW" for b in "aeiou"][:60]
    names = [(given, surname) for given, surname in zip([*NAMES["latin", "m"], *(f"Jo{a}" for a in "bcdfghjklm")] * 5, surnames)]
    rows = [(i, f"Mr {given} {surname} is here") for i, (given, surname) in enumerate(names)]
    made = {r.doc_id: r.text.split()[1:3] for r in replace_private(documents(rows), b"key").collect()}
    for part in (0, 1):
        surrogates = {names[i][part]: new[part] for i, new in made.items()}
        assert len(set(surrogates.values())) == len(surrogates) and not set(surrogates) & set(surrogates.values())
