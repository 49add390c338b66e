"""The trend kept by the stream equals the trend of the facts it loaded, across restarts, replays and micro-batch sizes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.reports import indicator_trend
from rentlens.sources.tables import read_table
from rentlens.streaming.state import SEED, FoldedState


def _rounded(trend):
    names = [c for c in trend.columns if c != "time"]
    return {r.time: tuple(None if r[c] is None else pytest.approx(r[c], abs=1e-6) for c in names) for r in trend.collect()}


def test_state_is_read_from_a_snapshot_and_few_changes(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    state = FoldedState(spark, f"{scratch}/folded", schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=3)
    assert state.latest().count() == 0
    state.add(spark.createDataFrame([(0, 100)], schema), SEED)
    for epoch in range(11):
        for _ in range(2):  # every micro-batch is replayed once
            state.add(spark.createDataFrame([(epoch % 2, 1)], schema), epoch)
        assert len(state.at(epoch).inputFiles()) <= 2 * (1 + 3) * 8
        assert {r.k: r.n for r in state.at(epoch).collect()} == {k: n for k, n in ((0, 101 + epoch // 2), (1, (epoch + 1) // 2)) if n}
    folders = {f.split("/folded/")[1].split("/")[1] for f in state.latest().inputFiles()}
    assert folders == {"through=8", "epoch=9", "epoch=10"}
