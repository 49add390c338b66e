"""Decoding of message values and reply bodies that are whole, broken or oddly written. All rows are made up for the tests."""

import math

import pytest

from rentlens.operators.quality import keep_priced
from rentlens.operators.risks import triage_replies
from rentlens.sources.messages import decode_listings, decode_rates, latest_rate

MESSAGE = "topic string, key binary, value binary, partition int, offset long, timestamp timestamp"


def _messages(spark, topic, values):
    return spark.createDataFrame([(topic, None, value, 0, i, None) for i, value in enumerate(values)], MESSAGE)


@pytest.mark.parametrize("value, price", [
    (b'{"id": "a", "price": 5.0}\n', 5.0),
    (b' \t{"id": "a", "price": 5.0}\r\n', 5.0),
    (b'{"id": "a", "id": "a", "price": 5.0}', 5.0),
    (b'{"id": "a", "price": 5.0}{"id": "b"}', None),
    (b'{"id": "a", "price": 5.0}}', None),
    (b'{"id": "a", "price": 5.0', None),
    ('{"id": "a", "price": 5.0, "ville": "Orlé'.encode()[:-1], None),
    (b"", None),
])
def test_listing_value(spark, value, price):
    row = decode_listings(_messages(spark, "raw-listings", [value])).first()
    assert (row.price, row.id) == (price, "a" if price else None)


def test_bare_nan_after_many_spaces_is_a_price(spark):
    row = decode_listings(_messages(spark, "raw-listings", [b'{"id": "a", "price":' + b" " * 40 + b"NaN}"])).first()
    assert row.id == "a" and math.isnan(row.price)


def test_rates(spark):
    messages = _messages(spark, "rates", [b'{"taux_nominal_20ans": NaN}', b'{"taux_nominal_20ans": 3.25}\n', b'{"taux_nominal'])
    assert [r.taux_nominal_20ans for r in decode_rates(messages).orderBy("offset").collect()] == [4.5, 3.25, 4.5]
    assert latest_rate(messages).first().offset == 1


@pytest.mark.parametrize("body, outcome", [
    ('{"data": [{"libelle_risque_long": "Inondation"}]}\n', "ok"),
    ('{"results": 1, "results": 2, "data": [{"a": 1}]}', "ok"),
    ('{"data": [{"a": 1}]}{"b": 2}', "error"),
    ('{"data": [1]}', "error"),
    ('{"data": []}', "no_data"),
    ("[1, 2]", "no_data"),
    ("", "error"),
])
def test_reply_body(spark, body, outcome):
    replies = spark.createDataFrame([(200, body)], "status int, body string")
    assert triage_replies(replies).first().outcome == outcome


def test_price_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/prices"
    spark.createDataFrame([(1.0,), (0.0,), (None,), (float("nan"),)], "price double").write.mode("overwrite").parquet(path)
    kept = keep_priced(spark.read.parquet(path))
    assert "GreaterThan(price,0.0)" in kept._jdf.queryExecution().executedPlan().toString()
    assert [r.price for r in kept.collect()] == [1.0]
