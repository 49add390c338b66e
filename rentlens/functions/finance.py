"""Investment indicators: loan payment, rent, cashflow, gross yield and score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.params import DEFAULT_SCORING, ScoringParams


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def monthly_payment(price: Column, rate_pct, months: int = DEFAULT_SCORING.months) -> Column:
    """Annuity of a loan of the whole price: price*m*(1+m)^n / ((1+m)^n - 1), m = rate/1200.

    A rate that is not positive gives price / n.
    """
    m = _col(rate_pct).cast("double") / F.lit(1200.0)
    growth = F.pow(F.lit(1.0) + m, F.lit(float(months)))
    annuity = price * m * growth / (growth - F.lit(1.0))
    return F.when(m > 0, annuity).otherwise(price / F.lit(float(months)))


def monthly_payment_reciprocal(price: Column, rate_pct, months: int = DEFAULT_SCORING.months) -> Column:
    """The same annuity written price*m / (1 - (1+m)^-n), as the second scoring path computes it."""
    m = _col(rate_pct).cast("double") / F.lit(1200.0)
    annuity = price * m / (F.lit(1.0) - F.pow(F.lit(1.0) + m, F.lit(-float(months))))
    return F.when(m > 0, annuity).otherwise(price / F.lit(float(months)))


def estimated_rent(price: Column, annual_yield: float = DEFAULT_SCORING.annual_rent_yield) -> Column:
    """Monthly rent: price * yield / 12, in that order."""
    return price * F.lit(float(annual_yield)) / F.lit(12.0)


def monthly_cashflow(rent: Column, payment: Column, charges: float = DEFAULT_SCORING.monthly_charges) -> Column:
    return rent - payment - F.lit(float(charges))


def gross_yield(rent: Column, price: Column) -> Column:
    """Gross yield in percent: rent * 12 / price * 100; null for a zero price."""
    return F.try_divide(rent * F.lit(12.0), price) * F.lit(100.0)


def investment_score(cashflow: Column, yield_pct: Column, params: ScoringParams = DEFAULT_SCORING) -> Column:
    """8 for a positive cashflow, else 6 for a yield above 6 %, else 4. Risks play no part."""
    return (
        F.when(cashflow > 0, F.lit(params.score_positive_cashflow))
        .when(yield_pct > F.lit(params.high_yield_threshold), F.lit(params.score_high_yield))
        .otherwise(F.lit(params.score_default))
    )
