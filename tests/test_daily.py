"""The daily run against the jobs it combines, and runs that follow each other."""

from __future__ import annotations

import pytest
from tillwise.plans import daily
from tillwise.sources.tables import read_table


def test_the_first_day_needs_a_warehouse(spark, odd, out_dir):
    with pytest.raises(ValueError, match="handed a warehouse"):
        daily.load_day(spark, read_table(spark, odd, "retail_feed"), read_table(spark, odd, "feed_files"), out_dir)
