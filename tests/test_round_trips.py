"""Jobs that write and read back: staging, JSON Lines, published messages, warehouse set-up."""

import json
import math

import pandas as pd
import pyarrow.parquet as pq

from compare import duck_connection
from rentlens.plans import file_jobs

STAGED_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT batch_ts FROM listing_feed)
SELECT 'batch_' || strftime(b.batch_ts, '%Y%m%d_%H%M%S') AS batch_id,
       (SELECT count(*) FROM listing_feed l WHERE l.batch_ts = b.batch_ts) AS n_listings,
       (SELECT count(*) FROM commune_risks r WHERE r.collected_at = b.batch_ts) AS n_risks,
       EXISTS (SELECT 1 FROM batch_rates r WHERE r.batch_ts = b.batch_ts) AS has_rate
FROM b
"""


def test_staged_counts(spark, sf0001):
    got = {tuple(r) for r in file_jobs.stage_batches(spark, sf0001).collect()}
    want = set(duck_connection(sf0001).sql(STAGED_COUNTS_SQL).fetchall())
    assert got == want


def test_market_trends_load_equals_one_write(spark, sf001):
    from rentlens.plans import quality_jobs
    stored = quality_jobs.market_trends_load(spark, sf001)
    trends = quality_jobs.market_trends_daily(spark, sf001).select(*stored.columns)
    assert stored.count() == trends.count()
    assert stored.exceptAll(trends).count() == 0
