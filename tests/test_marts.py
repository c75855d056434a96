"""The seven marts and their companions against DuckDB expected-result SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillwise.plans import marts

CASES = [
    (marts.monthly_category_revenue_query, marts.MONTHLY_CATEGORY_REVENUE_SQL),
    (marts.monthly_average_check_query, marts.MONTHLY_AVERAGE_CHECK_SQL),
    (marts.cohort_retention_query, marts.COHORT_RETENTION_SQL),
    (marts.customer_category_activity_query, marts.CUSTOMER_CATEGORY_ACTIVITY_SQL),
    (marts.sales_channel_summary_query, marts.SALES_CHANNEL_SUMMARY_SQL),
    (marts.omnichannel_customers_query, marts.OMNICHANNEL_CUSTOMERS_SQL),
    (marts.payment_method_summary_query, marts.PAYMENT_METHOD_SUMMARY_SQL),
    (marts.customer_channel_type_query, marts.CUSTOMER_CHANNEL_TYPE_SQL),
    (marts.customer_lifecycle_stats_query, marts.CUSTOMER_LIFECYCLE_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_matches_expected_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
