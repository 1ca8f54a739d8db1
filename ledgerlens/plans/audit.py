"""Database-wide smoke audit: the shop's checks returned together as named result sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans import controls as C
from ledgerlens.plans import reports as R
from ledgerlens.sources.tables import Shop


def shop_audit(shop: Shop) -> dict[str, DataFrame]:
    """Table counts, join listings, aggregates, orphan and edge counts, and samples."""
    return {
        "table_counts": C.table_counts(shop),
        "product_catalog": R.product_catalog(shop),
        "order_summary": C.order_summary(shop),
        "category_stats": R.category_stats(shop),
        "sales_by_status": R.sales_by_status(shop),
        "top_products_by_units": R.top_products_by_units(shop),
        "top_customers_by_spend": R.top_customers_by_spend(shop),
        "orphan_counts": C.orphan_counts(shop),
        "edge_value_counts": C.edge_value_counts(shop.products),
        "preview_users": C.preview(shop.users, ["id", "email", "name", "active"]),
        "preview_products": C.preview(shop.products, ["id", "code", "name", "price", "stock"]),
    }


def as_one_table(results: dict[str, DataFrame]) -> DataFrame:
    """All result sets in one DataFrame: ``result_set`` and each row as JSON (``row``)."""
    parts = [df.select(F.lit(name).alias("result_set"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)
