"""Operators on rows built here: quality gate, reply triage, risk joins, loads, messages and files."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rentlens.operators.quality import flag_quality, split_by_quality
from rentlens.operators.risks import join_latest_risks, join_risks_fanout, summarize_replies, triage_replies
from rentlens.operators.warehouse import classify_candidates, flag_loadable, load_counts
from rentlens.schemas import FACT_SCHEMA, LISTING_SCHEMA, MESSAGE_SCHEMA
from rentlens.sources import jsonl, messages as msg, staging

UUID_A = "00000000-0000-4000-8000-00000000000a"
UUID_B = "00000000-0000-4000-8000-00000000000b"


def test_quality_bounds(spark):
    rows = [(i, s, p) for i, (s, p) in enumerate([
        (10, 1.0), (11, 1.0), (500, 1.0), (501, 1.0), (None, 1.0),
        (50, 0.0), (50, 0.01), (50, 5_000_000.0), (50, 5_000_000.01), (50, None), (50, float("nan")), (None, None)])]
    df = spark.createDataFrame(rows, "seq long, surface int, price double")
    got = {r.seq: (r.is_valid, r.reason) for r in flag_quality(df).collect()}
    assert [got[i][0] for i in range(12)] == [False, True, True, False, False,
                                             False, True, True, False, False, True, False]
    assert got[0][1] == "surface" and got[5][1] == "price" and got[11][1] == "both"
    valid, rejected = split_by_quality(df)
    assert valid.count() + rejected.count() == df.count()


def test_reply_triage_and_summary(spark):
    bodies = [
        (1, 200, json.dumps({"data": [{"libelle_risque_long": "inondation", "classement_sismique": 1},
                                      {"libelle_risque_long": "Industriel", "classement_sismique": 4}]}), "ok"),
        (2, 200, '{"data":[]}', "no_data"),
        (3, 200, "{}", "no_data"),
        (4, 200, '{"data":', "error"),
        (5, 500, '{"data":[{"a":1}]}', "error"),
        (6, 200, None, "error"),
        (7, 200, "", "error"),
        (8, 200, "[1, 2]", "no_data"),
        (9, 200, '{"data": null}', "no_data"),
        (10, 200, '{"data": 0}', "no_data"),
        (11, 200, '{"data": false}', "no_data"),
        (12, 200, '{"data": ""}', "no_data"),
        (13, 200, '{"data": {}}', "no_data"),
        (14, 200, '{"data": "x"}', "error"),
        (15, 200, '{"data": [1]}', "error"),
        (16, 200, '{"data": [{"a": 1}, null]}', "error"),
        (17, 200, '{"data": {"a": 1}}', "error"),
        (18, 200, '{"data": [{"libelle_risque_long": "Inondation", "classement_sismique": "2 (Faible)"}]} x', "error"),
        (19, 200, '{"data": [{"libelle_risque_long": "Inondation ", "classement_sismique": 2.0}], "results": 1}', "ok"),
    ]
    df = spark.createDataFrame([(i, "01001", dt.datetime(2025, 1, 1), s, b) for i, s, b, _ in bodies],
                               "reply_id long, code_insee string, fetched_at timestamp_ntz, status int, body string")
    got = {r.reply_id: r.outcome for r in triage_replies(df).collect()}
    assert got == {i: want for i, _, _, want in bodies}
    summary = {r.reply_id: r for r in summarize_replies(df).collect()}
    assert set(summary) == {1, 19}
    assert (summary[1].risque_inondation, summary[1].risque_industriel, summary[1].risque_sismique) == (False, True, 1)
    assert (summary[19].risque_inondation, summary[19].risque_sismique) == (False, 0)


def test_latest_and_fanout_risk_joins(spark):
    listings = spark.createDataFrame([(1, "01001"), (2, "99999"), (3, None), (4, "")], "seq long, code_insee string")
    risks = spark.createDataFrame([
        ("01001", True, None, 1, dt.datetime(2025, 1, 1)),
        ("01001", False, True, 3, dt.datetime(2025, 2, 1)),
        ("01001", None, False, None, dt.datetime(2025, 2, 1)),
    ], "code_insee string, risque_inondation boolean, risque_industriel boolean, risque_sismique int, "
       "collected_at timestamp_ntz")
    latest = {r.seq: r for r in join_latest_risks(listings, risks).collect()}
    assert len(latest) == 4
    assert (latest[1].matched, latest[1].risque_inondation, latest[1].risque_industriel, latest[1].risque_sismique) \
        == (True, False, True, 3)
    assert not latest[2].matched and not latest[3].matched and not latest[4].matched
    fanout = join_risks_fanout(listings, risks).collect()
    assert len(fanout) == 3 + 1 + 1 + 1


def _candidates(spark, rows):
    schema = ("seq long, id string, code_insee string, price double, loyer_estime double, rentabilite_brute double, "
              "cashflow double, score_investissement double, batch_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_classification_law(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [(i, UUID_A if i % 2 else "bad", "1" * (11 if i == 4 else 5), 1.0, 1.0, 1.0, 1.0, 4.0, ts)
            for i in range(10)]
    flagged = flag_loadable(_candidates(spark, rows))
    existing = spark.createDataFrame([], FACT_SCHEMA).select("listing_id")
    c = load_counts(classify_candidates(flagged, existing, ["seq"])).first()
    assert c.total_in == c.inserted + c.failed + c.duplicates == 10
    assert (c.inserted, c.failed) == (1, 5)


def test_messages_round_trip(spark):
    listings = spark.createDataFrame([
        ("a", None, None, "", None, 1, 1, float("nan"), None, None),
        ("b", None, None, "01001", "Vé", 50, 2, 10.0, "A", "x"),
    ], LISTING_SCHEMA)
    m = msg.listing_messages(listings).collect()
    assert m[0].key is None and m[1].key == b"01001"
    assert json.loads(m[1].value.decode())["ville"] == "Vé"
    assert "null" in m[0].value.decode()


def test_latest_rate_and_decoding(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("rates", None, b'{"date_valeur":"2025-01-01","taux_euribor_3m":3.0,"taux_nominal_20ans":4.2}', 0, 0, ts),
            ("rates", None, b'{"date_valeur":"2025-01-02","taux_euribor_3m":3.1}', 0, 1, ts),
            ("rates", None, b'{"date_valeur":"2025-01-03"', 0, 2, ts),
            ("raw-listings", b"01001", b'{"id":"x","price":"NaN","surface":2.5}', 1, 5, ts)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    latest = msg.latest_rate(df).collect()
    assert len(latest) == 1 and latest[0].offset == 1 and latest[0].taux_nominal_20ans is None
    decoded = {r.offset: r for r in msg.decode_rates(df).collect()}
    assert decoded[1].taux_nominal_20ans == 4.5 and decoded[2].date_valeur is None and decoded[2].taux_nominal_20ans == 4.5
    listing = msg.decode_listings(df).first()
    assert listing.id == "x" and listing.surface is None and listing.key == "01001"


def test_read_enriched_skips_junk(spark, scratch):
    folder = f"{scratch}/enriched_junk"
    spark.createDataFrame([('{"seq": 1, "id": "a"}',), ("",), ("   ",), ("{bad",), ('{"seq": 2}',)], "value string") \
        .coalesce(1).write.mode("overwrite").text(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.endswith(".txt"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name[:-4] + ".json"))
    spark.createDataFrame([('{"seq": 3}',)], "value string").write.mode("append").text(folder)
    got = sorted(r.seq for r in jsonl.read_enriched(spark, folder).collect())
    assert got == [1, 2]


def test_read_rates_empty_object(spark, scratch):
    path = f"{scratch}/rates_empty.json"
    with open(path, "w") as f:
        f.write("{}")
    row = jsonl.read_rates(spark, path).first()
    assert row.taux_nominal_20ans == 4.5


def test_staging_replaces_one_batch(spark, scratch):
    root = f"{scratch}/staged"
    ts1, ts2 = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)
    listings = spark.createDataFrame([(ts1, "a") + (None,) * 9, (ts2, "b") + (None,) * 9, (ts2, "c") + (None,) * 9],
                                     f"batch_ts timestamp_ntz, {fields}")
    risks = spark.createDataFrame([("01001", True, False, 1, ts1)],
                                  "code_insee string, risque_inondation boolean, risque_industriel boolean, "
                                  "risque_sismique int, collected_at timestamp_ntz")
    rates = spark.createDataFrame([(ts2, "2025-01-01", 3.0, 4.2, 6.2)],
                                  "batch_ts timestamp_ntz, date_valeur string, taux_euribor_3m double, "
                                  "taux_nominal_20ans double, taux_usure double")
    staging.stage_batches(listings, risks, rates, listings.select("batch_ts"), root)
    counts = {r.batch_id: (r.n_listings, r.n_risks, r.has_rate) for r in staging.staged_counts(spark, root).collect()}
    assert counts == {"batch_20250101_010000": (1, 1, False), "batch_20250101_020000": (2, 0, True)}
    staging.stage_batches(listings.filter(F.col("id") == "b"), risks, rates,
                          listings.filter(F.col("batch_ts") == ts2).select("batch_ts"), root)
    counts = {r.batch_id: (r.n_listings, r.n_risks, r.has_rate) for r in staging.staged_counts(spark, root).collect()}
    assert counts == {"batch_20250101_010000": (1, 1, False), "batch_20250101_020000": (1, 0, True)}


def test_staged_files_follow_batches_not_feed_partitions(spark, scratch, monkeypatch):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)
    rows = [(dt.datetime(2025, 1, 1, 1 + i % 2), str(i)) + (None,) * 9 for i in range(64)]
    listings = spark.createDataFrame(rows, f"batch_ts timestamp_ntz, {fields}").repartition(16)
    risks = spark.createDataFrame([], "code_insee string, risque_inondation boolean, risque_industriel boolean, "
                                      "risque_sismique int, collected_at timestamp_ntz")
    rates = spark.createDataFrame([], "batch_ts timestamp_ntz, date_valeur string, taux_euribor_3m double, "
                                      "taux_nominal_20ans double, taux_usure double")

    def listing_files(root):
        staging.stage_batches(listings, risks, rates, listings.select("batch_ts"), root)
        assert {r.n_listings for r in staging.staged_counts(spark, root).collect()} == {32}
        return len(staging.read_staged(spark, root).filter(F.col("input") == "listings").select(F.input_file_name()).distinct().collect())

    assert listing_files(f"{scratch}/staged_small") == 2
    monkeypatch.setattr(staging, "LISTINGS_PER_FILE", 8)
    assert 2 < listing_files(f"{scratch}/staged_large") <= 8


def test_strict_batch_inputs_raise_on_first_bad_batch(spark):
    import pytest

    from rentlens.operators.quality import MissingBatchInputs, enforce_batch_inputs
    per_batch = spark.createDataFrame([(dt.datetime(2025, 1, 1, 2), True), (dt.datetime(2025, 1, 1, 5), False),
                                       (dt.datetime(2025, 1, 1, 3), False)], "batch_ts timestamp_ntz, ok boolean")
    with pytest.raises(MissingBatchInputs, match="2025-01-01 03:00:00"):
        enforce_batch_inputs(per_batch, strict=True)
    assert enforce_batch_inputs(per_batch, strict=False).count() == 1


def test_inconsistent_rate_raises_or_is_set_aside(spark):
    import pytest

    from rentlens.operators.rates import check_rates, derive_rate_record
    pages = spark.createDataFrame([(1, 3.0, dt.datetime(2025, 1, 1)), (2, 17.0, dt.datetime(2025, 1, 1))],
                                  "page_id long, index_rate double, fetched_at timestamp_ntz")
    rates = derive_rate_record(pages)
    ok, bad = check_rates(rates, on_error="split")
    assert [r.page_id for r in ok.collect()] == [1] and [r.page_id for r in bad.collect()] == [2]
    checked = check_rates(rates, on_error="raise")
    with pytest.raises(Exception, match="inconsistent rates"):
        checked.collect()


def test_stamp_batch(spark):
    from rentlens.operators.stamps import stamp_batch
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 14), None), (dt.datetime(2025, 3, 1, 15), "2025-02-28")],
                               "batch_ts timestamp_ntz, batch_date string")
    replaced = stamp_batch(df).collect()
    assert [r.batch_id for r in replaced] == ["20250301_140000", "20250301_150000"]
    assert [r.batch_date for r in replaced] == ["2025-03-01", "2025-03-01"]
    assert len({r.spark_processed_at for r in replaced}) == 1
    kept = stamp_batch(df, replace_batch_date=False).collect()
    assert [r.batch_date for r in kept] == ["2025-03-01", "2025-02-28"]


def test_enrich_reports_counts(spark, sf0001):
    from rentlens.operators.enrich import enrich_observed
    from rentlens.sources.tables import read_table
    feed = read_table(spark, sf0001, "listing_feed")
    scored, counts = enrich_observed(feed, read_table(spark, sf0001, "commune_risks"),
                                     read_table(spark, sf0001, "batch_rates"))
    n = scored.count()
    got = counts.get()
    assert got == {"n_input": feed.count(), "n_output": n}


def test_decode_topic(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("georisks", b"01001", b'{"code_insee":"01001","risque_sismique":2}', 0, 3, ts),
            ("rates", None, b"{}", 0, 4, ts)]
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("code_insee", StringType()), StructField("risque_sismique", IntegerType())])
    out = msg.decode_topic(spark.createDataFrame(rows, MESSAGE_SCHEMA), "georisks", schema).collect()
    assert [(r.offset, r.code_insee, r.risque_sismique, r._complete) for r in out] == [(3, "01001", 2, True)]


def test_scalar_row_attach_keeps_rows_without_a_record(spark):
    from rentlens.operators.scalars import with_scalar_row
    df = spark.createDataFrame([(1,), (2,)], "x int")
    empty = spark.createDataFrame([], "rate double")
    assert [r.rate for r in with_scalar_row(df, empty).collect()] == [None, None]
    one = spark.createDataFrame([(4.2,), (9.9,)], "rate double").limit(1)
    assert len({r.rate for r in with_scalar_row(df, one).collect()}) == 1


def test_cluster_settings_scale_with_input():
    from rentlens.session import cluster_settings
    small = cluster_settings(total_cores=8, input_bytes=1 << 20)
    big = cluster_settings(total_cores=8000, input_bytes=100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
