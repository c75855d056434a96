"""Analytics, customer, staging and feed reports against DuckDB expected-result SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillwise.plans import analytics, core, customers, quality
from tillwise.sources import feed

CASES = [
    (analytics.monthly_kpi_summary, analytics.MONTHLY_KPI_SUMMARY_SQL),
    (analytics.category_month_over_month, analytics.CATEGORY_MONTH_OVER_MONTH_SQL),
    (analytics.category_year_over_year, analytics.CATEGORY_YEAR_OVER_YEAR_SQL),
    (analytics.category_revenue_share, analytics.CATEGORY_REVENUE_SHARE_SQL),
    (analytics.top_products_per_category_month, analytics.TOP_PRODUCTS_PER_CATEGORY_MONTH_SQL),
    (analytics.daily_revenue_rolling, analytics.DAILY_REVENUE_ROLLING_SQL),
    (analytics.weekday_sales_pattern, analytics.WEEKDAY_SALES_PATTERN_SQL),
    (analytics.product_price_history, analytics.PRODUCT_PRICE_HISTORY_SQL),
    (analytics.order_value_bands, analytics.ORDER_VALUE_BANDS_SQL),
    (analytics.mart_coverage_gaps, analytics.MART_COVERAGE_GAPS_SQL),
    (analytics.dormant_products, analytics.DORMANT_PRODUCTS_SQL),
    (analytics.price_outliers, analytics.PRICE_OUTLIERS_SQL),
    (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.cohort_retention_matrix, customers.COHORT_RETENTION_MATRIX_SQL),
    (customers.new_vs_returning_revenue, customers.NEW_VS_RETURNING_REVENUE_SQL),
    (customers.rolling_active_customers, customers.ROLLING_ACTIVE_CUSTOMERS_SQL),
    (customers.vip_and_dormant_customers, customers.VIP_AND_DORMANT_CUSTOMERS_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.customer_category_affinity, customers.CUSTOMER_CATEGORY_AFFINITY_SQL),
    (customers.repeat_purchase_interval, customers.REPEAT_PURCHASE_INTERVAL_SQL),
    (customers.customer_revenue_concentration, customers.CUSTOMER_REVENUE_CONCENTRATION_SQL),
    (core.staging_mark_processed, core.STAGING_MARK_PROCESSED_SQL),
    (core.product_dimension_build, core.PRODUCT_DIMENSION_BUILD_SQL),
    (core.product_dimension_upsert, core.PRODUCT_DIMENSION_UPSERT_SQL),
    (core.product_category_conflicts, core.PRODUCT_CATEGORY_CONFLICTS_SQL),
    (core.staging_key_conflicts, core.STAGING_KEY_CONFLICTS_SQL),
    (quality.staging_backlog, quality.STAGING_BACKLOG_SQL),
    (quality.location_channel_mismatch, quality.LOCATION_CHANNEL_MISMATCH_SQL),
    (quality.payment_method_variants, quality.PAYMENT_METHOD_VARIANTS_SQL),
    (feed.normalized_feed, feed.NORMALIZED_FEED_SQL),
    (feed.feed_file_audit, feed.FEED_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_expected_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
