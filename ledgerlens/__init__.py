"""Order analytics on Spark with evidence for every figure.

The library loads a five-table shop (categories, users, products, orders and
order lines) under its declared types and rules, computes sales and customer
reports, and backs each report with control queries that recompute totals,
check grains and expose orphaned rows and inflated joins.  Every function maps
DataFrames to DataFrames, so Catalyst plans the whole job and the same code
runs on a laptop or a cluster.
"""

from ledgerlens.sources.tables import Shop, load_shop, read_table

__all__ = ["Shop", "load_shop", "read_table"]
