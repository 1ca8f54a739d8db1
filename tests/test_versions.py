"""Live tables: the nightly update against a plain version, and stopped at several steps."""

from __future__ import annotations

import pandas as pd
import pytest

import brute_intake as B
from ledgerlens.plans.nightly import nightly_update
from ledgerlens.session import fresh_workspace
from ledgerlens.sources import versions as V
from ledgerlens.sources.tables import read_table

PARENTS = {"categories": [], "users": [], "products": ["category_id"], "orders": ["user_id"],
           "order_items": ["order_id", "product_id"]}


def test_a_folder_without_tables(spark):
    with pytest.raises(FileNotFoundError):
        V.latest(spark, fresh_workspace(spark, "test-live"))
