"""Physical plans: the scoring path stays on the JVM, broadcasts its small sides and prunes its scans."""

import re

from rentlens.plans import rate_jobs, report_jobs


def plan_of(df) -> str:
    """The physical plan adaptive execution settled on (after running the query)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_reports_project_only_needed_columns(spark, sf001):
    plan = plan_of(report_jobs.city_distribution(spark, sf001))
    assert "ReadSchema: struct<code_insee:string,prix_acquisition:double>" in plan
    assert "partial_count" in plan or "partial_avg" in plan


def test_python_only_in_page_parsing(spark, sf001):
    plan = plan_of(rate_jobs.extract_index_rate(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
