"""Tables that follow new data: order statuses from a stream, and the daily sales summary after a load."""

from __future__ import annotations

import pytest

from duck import connect
from ledgerlens.plans import sales_summary as SS
from ledgerlens.plans.nightly import nightly_update
from ledgerlens.sources.tables import load_shop, read_table


def test_sales_are_added_up_in_partitions_that_stay_apart(spark, sf001):
    """Merged partitions would be sorted and added up as one, in the memory of one task."""
    text = SS.daily_sales(load_shop(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert text.count("REPARTITION_BY_NUM") >= 2
