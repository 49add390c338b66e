"""Column functions on rows built here: rounding, indicators, seismic levels, identifiers, rates, HTML."""

import math

import pytest
from pyspark.sql import functions as F
from rentlens.functions.ids import is_uuid, normalize_uuid
from rentlens.functions.labels import city_label
from rentlens.functions.rounding import round_half_even_exact, round_half_up
from rentlens.operators.enrich import score
from rentlens.params import ScoringParams


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (-2.675,), (None,)], "x double")
    rows = df.select(round_half_up(F.col("x")).alias("u"), round_half_even_exact(F.col("x")).alias("e")).collect()
    assert [r.u for r in rows] == [2.68, 0.13, 1.01, -2.68, None]
    assert [r.e for r in rows] == [round(2.675, 2), round(0.125, 2), round(1.005, 2), round(-2.675, 2), None]


# price, rate %, rent yield, then staged and final: mensualite, loyer, cashflow, yield, score
INDICATOR_CASES = [
    (200000, 4.7, 0.05, (1286.99, 833.33, -603.66, 5.00, 4.0), (1286.99, 833.33, -603.66, 5.00, 4.0)),
    (200000, 4.5, 0.05, (1265.30, 833.33, -581.97, 5.00, 4.0), (1265.30, 833.33, -581.97, 5.00, 4.0)),
    (200000, 0.0, 0.05, (833.33, 833.33, -150.00, 5.00, 4.0), (833.33, 833.33, -150.00, 5.00, 4.0)),
    (200000, 4.7, 0.07, (1286.99, 1166.67, -270.32, 7.00, 6.0), (1286.99, 1166.67, -270.33, 7.00, 6.0)),
    (200000, 4.7, 0.09, (1286.99, 1500.00, 63.01, 9.00, 8.0), (1286.99, 1500.00, 63.01, 9.00, 8.0)),
    (1.5, 4.7, 0.05, (0.01, 0.01, -150.00, 8.00, 6.0), (0.01, 0.01, -150.00, 5.00, 4.0)),
]


@pytest.mark.parametrize("price,rate,yld,staged,final", INDICATOR_CASES)
def test_indicators(spark, price, rate, yld, staged, final):
    df = spark.createDataFrame([(float(price), rate)], "price double, taux_nominal_20ans double")
    cols = ["mensualite", "loyer_estime", "cashflow", "rentabilite_brute", "score_investissement"]
    for rounding, expected in (("staged", staged), ("final", final)):
        params = ScoringParams(annual_rent_yield=yld, rounding=rounding)
        row = score(df, params=params).first()
        assert tuple(row[c] for c in cols) == pytest.approx(expected, abs=1e-9), rounding


def test_uuid_rules(spark):
    ids = [
        ("621ef3ba-f87b-440a-87b5-000010000000", "621ef3ba-f87b-440a-87b5-000010000000"),
        ("621EF3BA-F87B-440A-87B5-000010000000", "621ef3ba-f87b-440a-87b5-000010000000"),
        ("{621ef3baf87b440a87b5000010000000}", "621ef3ba-f87b-440a-87b5-000010000000"),
        ("621e-f3ba-f87b-440a-87b5-0000-1000-0000", "621ef3ba-f87b-440a-87b5-000010000000"),
        ("{621ef3ba-f87b-440a-87b5-000010000000", None),
        ("621ef3ba-f87b-440a-87b5-00001000000", None),
        ("621ef3ba--f87b-440a-87b5-000010000000", None),
        ("not-a-uuid", None),
        (None, None),
    ]
    df = spark.createDataFrame(ids, "id string, want string")
    for r in df.select("want", normalize_uuid(F.col("id")).alias("got"), is_uuid(F.col("id")).alias("ok")).collect():
        assert r.got == r.want
        assert r.ok == (r.want is not None)


def test_city_label(spark):
    df = spark.createDataFrame([("75056",), ("2A004",), (None,)], "c string")
    assert [r.v for r in df.select(city_label(F.col("c")).alias("v")).collect()] == ["Paris", "2A004", None]


PAGE = '<html><body><div class="{cls}"><table><tr><td>1</td><td>{cell}</td></tr></table></div></body></html>'
