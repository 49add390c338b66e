"""The indicator trend as sums and counts, which can be added up load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fact column and the name of its mean in the trend.
INDICATORS = {"cashflow": "cashflow_moyen", "rentabilite_brute": "rentabilite_moyenne", "score_investissement": "score_moyen"}

TREND_SUMS = T.StructType([T.StructField("time", T.TimestampNTZType()), *[
    T.StructField(f"{kind}_{c}", kind_type) for c in INDICATORS for kind, kind_type in (("sum", T.DoubleType()), ("n", T.LongType()))]])


def trend_sums(facts: DataFrame) -> DataFrame:
    """Per load batch, the sum and number of each indicator's non-null values."""
    sums = [agg for c in INDICATORS for agg in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))]
    return facts.groupBy(F.col("date_creation").alias("time")).agg(*sums)


def add_trend_sums(parts: DataFrame) -> DataFrame:
    """The sums of several loads together."""
    return parts.groupBy("time").agg(*[F.sum(f.name).alias(f.name) for f in TREND_SUMS.fields[1:]])


def trend_means(sums: DataFrame) -> DataFrame:
    """The trend: each indicator's mean per batch, null where it has no value."""
    return sums.select("time", *[F.try_divide(f"sum_{c}", f"n_{c}").alias(name) for c, name in INDICATORS.items()])
