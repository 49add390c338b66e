"""Constants of the scoring model, kept as parameters.

The defaults are the values the hourly investment pipeline has always used:
a 20-year loan (240 monthly payments), a 5 % gross rent yield, 150 euros of
monthly charges, score bands 8 / 6 / 4, the collector's quality bounds and the
bank margins used to derive loan rates from the interbank index.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringParams:
    """Loan, rent and score constants of the investment model."""

    months: int = 240
    annual_rent_yield: float = 0.05
    monthly_charges: float = 150.0
    default_nominal_rate: float = 4.5
    score_positive_cashflow: float = 8.0
    score_high_yield: float = 6.0
    score_default: float = 4.0
    high_yield_threshold: float = 6.0
    rounding: str = "staged"  # "staged": round each indicator before the next; "final": once at the end


@dataclass(frozen=True)
class QualityRules:
    """Bounds of the listing quality gate: lower bounds exclusive, upper bounds inclusive."""

    min_surface: float = 10.0
    max_surface: float = 500.0
    min_price: float = 0.0
    max_price: float = 5_000_000.0


@dataclass(frozen=True)
class RateRules:
    """How the loan rates are derived from the three-month interbank index."""

    fallback_index: float = 3.5
    bank_margin: float = 1.2
    usury_spread: float = 2.0
    min_reasonable: float = 0.0
    max_reasonable: float = 20.0


DEFAULT_SCORING = ScoringParams()
DEFAULT_QUALITY = QualityRules()
DEFAULT_RATES = RateRules()
