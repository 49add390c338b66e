"""Rates and staged inputs by the time they were known; all rows are made up for the tests."""

import datetime as dt
import json
from rentlens.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA
from rentlens.sources import staging
from rentlens.sources import messages as msg

DAY = dt.datetime(2026, 3, 1)
UTC = dt.timezone.utc


def at(hour, minute=0):
    return DAY.replace(hour=hour, minute=minute)


def test_last_rate_message_counts_even_if_broken(spark):
    rows = [("rates", None, value, 0, offset, at(1)) for offset, value in [(1, b'{"taux_usure": 5.0}'), (2, b"{broken")]]
    last = msg.last_rate_message(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.offset, r.taux_usure) for r in last] == [(2, None)]


def test_staged_batches_are_scored_from_their_own_files(spark, scratch):
    listing = lambda i, code, price: (at(i), f"l{i}", None, None, code, None, 50, 2, price, None, None)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)
    listings = spark.createDataFrame([listing(1, "01", 100000.0), listing(2, "", 100000.0), listing(3, "03", None)],
                                     "batch_ts timestamp_ntz, " + fields)
    risks = spark.createDataFrame([("01", True, None, 3, at(1)), ("01", False, True, 2, at(1)), ("", True, True, 5, at(2))],
                                  "code_insee string, risque_inondation boolean, risque_industriel boolean, risque_sismique int, "
                                  "collected_at timestamp_ntz")
    rates = spark.createDataFrame([(at(1), None, None, 0.0, None), (at(1), None, None, None, None), (at(2), None, None, None, None)],
                                  "batch_ts timestamp_ntz, date_valeur string, taux_euribor_3m double, taux_nominal_20ans double, taux_usure double")
    root, out = f"{scratch}/staged_by_hand", f"{scratch}/scored_by_hand"
    counts = staging.stage_batches(listings, risks, rates, listings.select("batch_ts"), root)
    hours = [f"batch_20260301_0{i}0000" for i in (1, 2, 3)]
    assert sorted(map(tuple, counts.collect())) == [(hours[0], 1, 2, True), (hours[1], 1, 1, True), (hours[2], 1, 0, False)]
    assert sorted(map(tuple, staging.staged_counts(spark, root).collect())) == sorted(map(tuple, counts.collect()))
    spark.createDataFrame([("{broken",), (json.dumps({"id": "x", "price": 100000.0}),)], "value string") \
        .write.mode("append").text(f"{root}/batch_id={hours[2]}/input=listings")
    assert staging.score_staged(spark, root, out).get() == {"n_input": 4, "n_output": 4}
    got = sorted((r.batch_id, r.id, r.risque_inondation, r.risque_industriel, r.risque_sismique, r.mensualite)
                 for r in staging.read_scored(spark, out).collect())
    at_default = 632.65  # 100,000 over 240 months at 4.5 %
    assert got == [("20260301_010000", "l1", False, True, 2, 416.67), ("20260301_010000", "l1", True, False, 3, 416.67),
                   ("20260301_020000", "l2", False, False, 0, at_default), ("20260301_030000", "x", False, False, 0, at_default)]
