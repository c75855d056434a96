"""Physical plan checks: no Python in the hot path, partial limits and pre-aggregation."""

from __future__ import annotations

import pytest

from tillwise.plans import analytics, core, marts
from tillwise.sources.tables import read_table


@pytest.fixture()
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return explain


@pytest.mark.parametrize("query", [
    marts.monthly_category_revenue_query, marts.monthly_average_check_query, marts.cohort_retention_query,
    marts.sales_channel_summary_query, marts.payment_method_summary_query, analytics.monthly_kpi_summary,
    core.staging_constraint_violations, core.legacy_typed_sales,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, plan_of, query):
    plan = plan_of(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_first_row_per_transaction_limits_before_shuffle(spark, sf001, plan_of):
    fact, _ = core.build_fact_full(read_table(spark, sf001, "staged_sales"))
    plan = plan_of(fact)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_category_revenue_aggregates_before_the_join(spark, sf001, plan_of):
    plan = plan_of(marts.monthly_category_revenue_query(spark, sf001))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]
