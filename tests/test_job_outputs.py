"""What jobs leave behind besides their result: quarantines, counts and appended rows."""

import pytest
from pyspark.sql import functions as F

from rentlens.operators.quality import MissingBatchInputs
from rentlens.plans import quality_jobs
from rentlens.sources.tables import read_table


def test_gate_passes_on_valid_listings_and_quarantines_the_others(spark, odd, scratch):
    folder = f"{scratch}/gate"
    gated = quality_jobs.listing_quality_gate(spark, odd, folder)
    feed = read_table(spark, odd, "listing_feed")
    assert gated.count() == feed.count()
    valid = spark.read.parquet(f"{folder}/listings/is_valid=true")
    rejected = spark.read.parquet(f"{folder}/listings/is_valid=false")
    assert valid.filter("surface > 10 AND surface <= 500 AND (price > 0 AND price <= 5000000 OR isnan(price))").count() == valid.count() > 0
    assert rejected.filter("reason IN ('surface', 'price', 'both')").count() == rejected.count() > 0
    counts = spark.read.parquet(f"{folder}/counts").agg(F.sum("n_valid"), F.sum("n_rejected")).first()
    assert tuple(counts) == (valid.count(), rejected.count())


def test_strict_inputs_stop_at_the_first_incomplete_batch(spark, sf0001):
    assert not quality_jobs.require_batch_inputs(spark, sf0001).filter("NOT ok").isEmpty()
    with pytest.raises(MissingBatchInputs):
        quality_jobs.require_batch_inputs(spark, sf0001, strict=True)
