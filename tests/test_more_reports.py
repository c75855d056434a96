"""Price changes, seasonality and the discount reports against DuckDB expected-result SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillwise.plans import analytics

CASES = [
    (analytics.product_price_changes, analytics.PRODUCT_PRICE_CHANGES_SQL),
    (analytics.category_seasonality_index, analytics.CATEGORY_SEASONALITY_INDEX_SQL),
    (analytics.discount_effectiveness, analytics.DISCOUNT_EFFECTIVENESS_SQL),
    (analytics.payment_discount_mix, analytics.PAYMENT_DISCOUNT_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)
