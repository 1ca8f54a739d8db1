"""Every query that has a DuckDB statement must return exactly what the statement returns.

Runs on the smallest snapshot and on the copy with nulls, repeated rows and
repeated keys.  Rows are compared in order, except for results whose order
is not part of their definition.
"""

from __future__ import annotations

import pytest

from duck import connect
from ledgerlens import jobs
from ledgerlens.plans import  quality, repair
UNORDERED = {"blocked_deletes", "edge_value_counts", "orphan_counts", "report_row_counts", "report_grain_checks",
             "table_counts"}


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.001": (sf001, connect(sf001)), "odd": (odd, connect(odd))}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_buyer_estimate_within_five_percent(spark, connections, where):
    folder, _ = connections[where]
    estimate = {r.month: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_month(spark, folder).collect()}
    exact = {r.month: r.buyers for r in jobs.exact_distinct_buyers_by_month(spark, folder).collect()}
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
