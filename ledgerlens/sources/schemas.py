"""Declared schemas and rules of the shop tables and their intake batches.

Parquet cannot enforce keys, checks, defaults or foreign keys, so each table
carries a ``TableSpec`` that states them; ``ledgerlens.operators.rules`` turns
the spec into violation checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()

# Order statuses the shop accepts, in lifecycle order.
STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
# Orders whose money has been collected.
SETTLED_STATUSES = ("paid", "shipped", "delivered")
CANCELLED = "cancelled"
DEFAULT_STATUS = "pending"

INT_MAX = 2147483647


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str          # logical name of the parent table
    on_delete: str       # "restrict" or "cascade"


@dataclass(frozen=True)
class TableSpec:
    """What one stored table promises: types, keys, lengths and checks."""

    name: str                     # logical name used in reports
    file: str                     # file name of the stored snapshot
    schema: T.StructType
    primary_key: str = "id"
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated: dict[str, tuple[str, str]] = field(default_factory=dict)
    description: str = ""


CATEGORIES = TableSpec(
    name="categories", file="shop_categories",
    schema=_struct(("id", T.LongType()), ("name", T.StringType()),
                   ("description", T.StringType()), ("created_at", TS)),
    unique=(("name",),), not_null=("id", "name"), max_length={"name": 100},
    description="Product categories of the shop catalogue.",
)

USERS = TableSpec(
    name="users", file="shop_users",
    schema=_struct(("id", T.LongType()), ("email", T.StringType()), ("name", T.StringType()),
                   ("password_hash", T.StringType()), ("active", T.BooleanType()),
                   ("created_at", TS), ("updated_at", TS)),
    unique=(("email",),), not_null=("id", "email", "name", "password_hash"),
    max_length={"email": 255, "name": 100},
    description="Registered customers.",
)

PRODUCTS = TableSpec(
    name="products", file="shop_products",
    schema=_struct(("id", T.LongType()), ("code", T.StringType()), ("name", T.StringType()),
                   ("description", T.StringType()), ("price", T.DecimalType(10, 2)),
                   ("stock", T.IntegerType()), ("category_id", T.LongType()),
                   ("active", T.BooleanType()), ("created_at", TS)),
    unique=(("code",),), not_null=("id", "code", "name", "price", "stock", "category_id"),
    max_length={"code": 50, "name": 200}, non_negative=("price", "stock"),
    foreign_keys=(ForeignKey("category_id", "categories", "restrict"),),
    description="Catalogue items with their current price and stock.",
)

ORDERS = TableSpec(
    name="orders", file="shop_orders",
    schema=_struct(("id", T.LongType()), ("user_id", T.LongType()), ("total", T.DecimalType(12, 2)),
                   ("status", T.StringType()), ("created_at", TS), ("updated_at", TS)),
    not_null=("id", "user_id", "total", "status"), max_length={"status": 20},
    non_negative=("total",), allowed={"status": STATUSES},
    foreign_keys=(ForeignKey("user_id", "users", "restrict"),),
    description="Order headers with the amount charged and the order status.",
)

ORDER_ITEMS = TableSpec(
    name="order_items", file="shop_order_lines",
    schema=_struct(("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
                   ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(10, 2)),
                   ("subtotal", T.DecimalType(12, 2))),
    unique=(("order_id", "product_id"),),
    not_null=("id", "order_id", "product_id", "quantity", "unit_price"),
    non_negative=("unit_price",), positive=("quantity",),
    foreign_keys=(ForeignKey("order_id", "orders", "cascade"),
                  ForeignKey("product_id", "products", "restrict")),
    generated={"subtotal": ("quantity", "unit_price")},
    description="Order lines: a product within an order at its purchase price.",
)

# Parents before children: the load and rebuild order.
STORED_SPECS = (CATEGORIES, USERS, PRODUCTS, ORDERS, ORDER_ITEMS)

_INTAKE_HEAD = (("batch_id", T.LongType()), ("seq", T.IntegerType()))
_INTAKE_TAIL = (("named", T.ArrayType(T.StringType(), True)), ("received_at", TS))

USER_INTAKE = _struct(*_INTAKE_HEAD, ("email", T.StringType()), ("name", T.StringType()),
                      ("password_hash", T.StringType()), ("active", T.BooleanType()),
                      ("created_at", TS), ("updated_at", TS), *_INTAKE_TAIL)
PRODUCT_INTAKE = _struct(*_INTAKE_HEAD, ("code", T.StringType()), ("name", T.StringType()),
                         ("description", T.StringType()), ("price", T.DecimalType(18, 4)),
                         ("stock", T.LongType()), ("category_id", T.LongType()),
                         ("active", T.BooleanType()), *_INTAKE_TAIL)
ORDER_INTAKE = _struct(*_INTAKE_HEAD, ("user_id", T.LongType()), ("total", T.DecimalType(20, 4)),
                       ("status", T.StringType()), ("created_at", TS), ("updated_at", TS),
                       *_INTAKE_TAIL)
LINE_INTAKE = _struct(*_INTAKE_HEAD, ("order_id", T.LongType()), ("product_id", T.LongType()),
                      ("quantity", T.LongType()), ("unit_price", T.DecimalType(18, 4)),
                      ("subtotal", T.DecimalType(18, 4)), *_INTAKE_TAIL)
DELETE_REQUESTS = _struct(("request_id", T.LongType()), ("target", T.StringType()),
                          ("target_id", T.LongType()), ("requested_at", TS))

STATUS_CHANGES = _struct(("change_id", T.LongType()), ("order_id", T.LongType()), ("status", T.StringType()),
                         ("changed_at", TS))

# Every input file and its declared schema.
DECLARED = {
    **{s.file: s.schema for s in STORED_SPECS},
    "user_intake": USER_INTAKE,
    "product_intake": PRODUCT_INTAKE,
    "order_intake": ORDER_INTAKE,
    "line_intake": LINE_INTAKE,
    "delete_requests": DELETE_REQUESTS,
    "order_status_changes": STATUS_CHANGES,
}
