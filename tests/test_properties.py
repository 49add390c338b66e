"""Generated inputs: Spark's parsing rules agree with plain-Python readings of them."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rentlens.functions.ids import is_uuid, normalize_uuid
from test_batch_run import is_uuid as reference_is_uuid
from test_batch_run import normalize as reference_normalize

LEVEL_TEXT = st.text(alphabet="0123456789+- ()xFaible.\t", max_size=8)
UUID_TEXT = st.lists(st.sampled_from(list("0123456789abcdefABCDEF-{}g")), min_size=28, max_size=40).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(UUID_TEXT, st.uuids().map(str), st.uuids().map(lambda u: "{" + u.hex.upper() + "}")),
                min_size=1, max_size=60))
def test_uuid_rules(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [(r.ok, r.norm) for r in df.select(is_uuid(F.col("id")).alias("ok"),
                                              normalize_uuid(F.col("id")).alias("norm")).collect()]
    want = [(reference_is_uuid(i), reference_normalize(i) if reference_is_uuid(i) else None) for i in ids]
    assert got == want
