"""Listing history in several loads, alerts over several runs, chains of homes, messages that can't be sent."""

import datetime as dt
import random
import statistics

from rentlens.operators.alerts import opportunities
from rentlens.sources.tables import read_table

START = dt.datetime(2025, 1, 1)
FEED = ("seq long, batch_ts timestamp_ntz, id string, code_insee string, ville string, surface int, nb_pieces int, price double, "
        "dpe string, description string")


def uuid_of(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def test_alerts_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(n, START + dt.timedelta(days=rng.randrange(200), hours=rng.randrange(24)), uuid_of(n % 400), rng.choice(["a", "a", "a", "b"]), None,
             rng.choice([20, 50, 80]), 2, float(rng.choice([50_000, 100_000, 150_000, 4_000_000])), "A", "") for n in range(600)]
    found = {r.listing_id: (r.seq, r.n_market, round(r.median_m2, 6)) for r in opportunities(spark.createDataFrame(rows, FEED)).collect()}
    want = {}
    for seq, ts, listing, code, _, surface, _, price, *_ in sorted(rows, key=lambda r: (r[1], r[0])):
        market = [r[7] / r[5] for r in rows if r[3] == code and 1 <= (ts.date() - r[1].date()).days <= 90]
        if len(market) >= 10 and price / surface <= 0.7 * statistics.median(market):
            want.setdefault(listing, (seq, len(market), round(statistics.median(market), 6)))
    assert found == want and len(want) > 20
