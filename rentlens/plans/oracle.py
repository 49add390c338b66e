"""Reference SQL for the jobs whose whole result SQL can state (DuckDB dialect).

Each statement reads the tables as views under their own names. Jobs with an
open column (a processing instant) or a result SQL cannot state (HTML
extraction, streams, writes) have no entry here; their tests use other means.
"""

from __future__ import annotations

from rentlens.plans import  quality_jobs, rate_jobs, report_jobs

REFERENCE_SQL = {
    "listing_quality_gate": quality_jobs.QUALITY_GATE_SQL,
    "rejected_listings": quality_jobs.REJECTED_LISTINGS_SQL,
    "listing_quality_counts": quality_jobs.QUALITY_COUNTS_SQL,
    "market_trends_daily": quality_jobs.MARKET_TRENDS_SQL,
    "risk_coverage_counts": quality_jobs.RISK_COVERAGE_SQL,
    "require_batch_inputs": quality_jobs.BATCH_INPUTS_SQL,
    "city_distribution": report_jobs.CITY_DISTRIBUTION_SQL,
    "listings_per_hour": report_jobs.LISTINGS_PER_HOUR_SQL,
    "indicator_trend": report_jobs.INDICATOR_TREND_SQL,
    "portfolio_kpis": report_jobs.PORTFOLIO_KPIS_SQL,
    "top_opportunities": report_jobs.TOP_OPPORTUNITIES_SQL,
    "attach_batch_rate": rate_jobs.BATCH_RATE_SQL,
}

# Statements for jobs with an open processing-instant column; compared on the other columns.
REFERENCE_SQL_EXCEPT_INSTANT = {
}


def oracle_queries() -> dict[str, str]:
    return dict(REFERENCE_SQL)
