"""Scoring listings as rental investments.

Two rounding behaviours exist:

* ``staged`` (the live job): each indicator is rounded half-up to the cent
  before the next one uses it, and the score uses the rounded values.
* ``final`` (the second path): indicators are computed unrounded, scored
  unrounded, and rounded once at the end to the cent nearest the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rentlens.functions.finance import (
    estimated_rent, gross_yield, investment_score, monthly_cashflow, monthly_payment, monthly_payment_reciprocal,
)
from rentlens.functions.rounding import round_half_even_exact, round_half_up
from rentlens.functions.timefmt import batch_id, iso_date
from rentlens.operators.quality import is_priced
from rentlens.operators.rates import attach_batch_rate
from rentlens.operators.risks import fill_risk_defaults, join_latest_risks, join_risks_fanout
from rentlens.params import DEFAULT_SCORING, ScoringParams


def indicator_columns(price: Column, rate: Column, params: ScoringParams = DEFAULT_SCORING) -> dict[str, Column]:
    """The five indicators of a listing as column expressions, rounded as ``params.rounding`` says."""
    if params.rounding == "staged":
        r = round_half_up
        payment = r(monthly_payment(price, rate, params.months))
        rent = r(estimated_rent(price, params.annual_rent_yield))
        cash = r(monthly_cashflow(rent, payment, params.monthly_charges))
        yld = r(gross_yield(rent, price))
        score = investment_score(cash, yld, params)
        return {"mensualite": payment, "loyer_estime": rent, "cashflow": cash,
                "rentabilite_brute": yld, "score_investissement": score}
    if params.rounding == "final":
        payment = monthly_payment_reciprocal(price, rate, params.months)
        rent = estimated_rent(price, params.annual_rent_yield)
        cash = monthly_cashflow(rent, payment, params.monthly_charges)
        yld = gross_yield(rent, price)
        r = round_half_even_exact
        return {"mensualite": r(payment), "loyer_estime": r(rent), "cashflow": r(cash),
                "rentabilite_brute": r(yld), "score_investissement": investment_score(cash, yld, params)}
    raise ValueError(f"unknown rounding {params.rounding!r}")


def score(df: DataFrame, rate_col: str = "taux_nominal_20ans", params: ScoringParams = DEFAULT_SCORING) -> DataFrame:
    """Adds the five indicators to rows that carry ``price`` and a nominal rate (one projection)."""
    return df.withColumns(indicator_columns(F.col("price"), F.col(rate_col), params))


def enrich(listings: DataFrame, risks: DataFrame, batch_rates: DataFrame | None,
           params: ScoringParams = DEFAULT_SCORING, risk_lookup: str = "latest",
           processed_at: Column | None = None) -> DataFrame:
    """Scores every priced listing: commune risks, batch loan rate, indicators and batch stamps.

    ``risk_lookup="latest"`` attaches each commune's latest risk row and sets
    ``risques_complets`` to whether the commune had one; ``"fanout"`` is the
    live job's plain left join, where repeated risk rows multiply listings and
    ``risques_complets`` is always true. The price filter runs first, so no
    division by a zero price is ever evaluated and the scan sees the predicate.
    Without ``batch_rates``, listings carry their own ``taux_nominal_20ans``.
    """
    priced = listings.filter(is_priced(F.col("price")))
    if risk_lookup == "latest":
        joined = join_latest_risks(priced, risks)
        joined = joined.withColumn("risques_complets", F.col("matched")).drop("matched")
    elif risk_lookup == "fanout":
        joined = join_risks_fanout(priced, risks)
        joined = joined.withColumn("risques_complets", F.lit(True)).drop("matched")
    else:
        raise ValueError(f"unknown risk_lookup {risk_lookup!r}")
    rated = fill_risk_defaults(joined)
    if batch_rates is not None:
        rated = attach_batch_rate(rated, batch_rates, params.default_nominal_rate)
    scored = score(rated, params=params)
    stamps = {
        "batch_id": batch_id(F.col("batch_ts")),
        "spark_processed_at": processed_at if processed_at is not None else F.current_timestamp(),
    }
    if params.rounding == "final":
        stamps["batch_date"] = iso_date(F.col("batch_ts"))
    return scored.withColumns(stamps)


def enrich_observed(listings: DataFrame, risks: DataFrame, batch_rates: DataFrame,
                    params: ScoringParams = DEFAULT_SCORING, risk_lookup: str = "latest"):
    """``enrich`` that also reports its input and output row counts.

    Returns (scored, counts): ``counts`` is an Observation filled by the first
    action on ``scored`` (its write, typically) with ``n_input`` and
    ``n_output``, so counting costs no extra pass over the data.
    """
    seen, kept = Observation("listings_in"), Observation("listings_scored")
    counted_in = listings.observe(seen, F.count(F.lit(1)).alias("n_input"))
    scored = enrich(counted_in, risks, batch_rates, params=params, risk_lookup=risk_lookup)
    return scored.observe(kept, F.count(F.lit(1)).alias("n_output")), RunCounts(seen, kept)


class RunCounts:
    """Input and output counts of one scoring run, available once it has been executed."""

    def __init__(self, seen: Observation, kept: Observation) -> None:
        self._seen, self._kept = seen, kept

    def get(self) -> dict[str, int]:
        return {**self._seen.get, **self._kept.get}
