"""A deliberately naive intake loader: one batch at a time, one row at a time.

It restates the load rules in plain Python over pandas frames so the Spark
loader can be checked against an independent, obviously sequential version.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

INT_MAX = 2147483647
STATUSES = {"pending", "paid", "shipped", "delivered", "cancelled"}


def _given(row, col, default=None):
    named = list(row["named"]) if row["named"] is not None else []
    if col in named:
        v = row[col]
        return None if _isnull(v) else v
    return default


def _isnull(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or (
        not isinstance(v, (list, tuple, str, bytes, Decimal)) and pd.isna(v))


def _round(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _money_bad(raw, digits):
    if raw is None:
        return False
    r = _round(raw)
    return r < 0 or abs(r) >= Decimal(10) ** digits


def _row_rules(table, row, ctx):
    """Return (violations, key, stored_value_dict) for one delivery."""
    v = set()
    if table == "users":
        email, name, pw = _given(row, "email"), _given(row, "name"), _given(row, "password_hash")
        for c, x in (("email", email), ("name", name), ("password_hash", pw)):
            if x is None:
                v.add(("not_null", c))
        if email is not None and len(email) > 255:
            v.add(("too_long", "email"))
        if name is not None and len(name) > 100:
            v.add(("too_long", "name"))
        if email is not None and email in ctx["stored_keys"]:
            v.add(("duplicate", "email"))
        return v, email
    if table == "products":
        code, name = _given(row, "code"), _given(row, "name")
        price, stock, cat = _given(row, "price"), _given(row, "stock", 0), _given(row, "category_id")
        for c, x in (("code", code), ("name", name), ("price", price), ("stock", stock), ("category_id", cat)):
            if x is None:
                v.add(("not_null", c))
        if _money_bad(price, 8):
            v.add(("out_of_range", "price"))
        if stock is not None and (stock < 0 or stock > INT_MAX):
            v.add(("out_of_range", "stock"))
        if code is not None and len(code) > 50:
            v.add(("too_long", "code"))
        if name is not None and len(name) > 200:
            v.add(("too_long", "name"))
        if cat is not None and cat not in ctx["parents"]["category_id"]:
            v.add(("no_parent", "category_id"))
        if code is not None and code in ctx["stored_keys"]:
            v.add(("duplicate", "code"))
        return v, code
    if table == "orders":
        user, total = _given(row, "user_id"), _given(row, "total", Decimal(0))
        status = _given(row, "status", "pending")
        for c, x in (("user_id", user), ("total", total), ("status", status)):
            if x is None:
                v.add(("not_null", c))
        if _money_bad(total, 10):
            v.add(("out_of_range", "total"))
        if status is not None and status not in STATUSES:
            v.add(("bad_status", "status"))
        if user is not None and user not in ctx["parents"]["user_id"]:
            v.add(("no_parent", "user_id"))
        return v, None
    order, product = _given(row, "order_id"), _given(row, "product_id")
    qty, price = _given(row, "quantity"), _given(row, "unit_price")
    for c, x in (("order_id", order), ("product_id", product), ("quantity", qty), ("unit_price", price)):
        if x is None:
            v.add(("not_null", c))
    if qty is not None and (qty <= 0 or qty > INT_MAX):
        v.add(("out_of_range", "quantity"))
    if _money_bad(price, 8):
        v.add(("out_of_range", "unit_price"))
    if "subtotal" in list(row["named"]):
        v.add(("generated", "subtotal"))
    if order is not None and order not in ctx["parents"]["order_id"]:
        v.add(("no_parent", "order_id"))
    if product is not None and product not in ctx["parents"]["product_id"]:
        v.add(("no_parent", "product_id"))
    key = None if order is None or product is None else (order, product)
    if key is not None and key in ctx["stored_keys"]:
        v.add(("duplicate", "order_id,product_id"))
    return v, key


KEY_LABEL = {"users": "email", "products": "code", "order_items": "order_id,product_id"}


def load_table(table, intake: pd.DataFrame, stored_keys: set, parents: dict, next_id: int):
    """Return (outcomes rows, violation rows, accepted ids list) for one intake table."""
    rows = intake.drop_duplicates(["batch_id", "seq"]).sort_values(["batch_id", "seq"])
    taken: set = set()
    outcomes, violations, new_ids = [], [], []
    ctx = {"stored_keys": stored_keys, "parents": parents}
    for batch, br in rows.groupby("batch_id", sort=True):
        judged = [(int(r["seq"]), *_row_rules(table, r, ctx)) for _, r in br.iterrows()]
        counts: dict = {}
        for _, _, key in judged:
            if key is not None:
                counts[key] = counts.get(key, 0) + 1
        bad = 0
        for seq, v, key in judged:
            if key is not None and (counts[key] > 1 or key in taken):
                v.add(("duplicate", KEY_LABEL[table]))
            bad += bool(v)
            violations += [(table, int(batch), seq, r, c) for r, c in v]
        accepted = bad == 0
        if accepted:
            first = next_id
            next_id += len(judged)
            new_ids += list(range(first, next_id))
            taken |= {k for _, _, k in judged if k is not None}
            outcomes.append((int(batch), len(judged), 0, True, first, next_id - 1))
        else:
            outcomes.append((int(batch), len(judged), bad, False, None, None))
    return outcomes, violations, new_ids


def load_all(tables: dict[str, pd.DataFrame], intake: dict[str, pd.DataFrame], chained: bool):
    """All four loads; ``chained`` lets children see parents accepted in the same run."""
    users, products, orders, lines, cats = (tables[k] for k in ("users", "products", "orders", "order_items",
                                                                 "categories"))
    out = {}
    out["users"] = load_table("users", intake["users"], set(users.email), {}, int(users.id.max()) + 1)
    out["products"] = load_table("products", intake["products"], set(products.code),
                                 {"category_id": set(cats.id)}, int(products.id.max()) + 1)
    user_ids = set(users.id) | (set(out["users"][2]) if chained else set())
    out["orders"] = load_table("orders", intake["orders"], set(), {"user_id": user_ids}, int(orders.id.max()) + 1)
    order_ids = set(orders.id) | (set(out["orders"][2]) if chained else set())
    product_ids = set(products.id) | (set(out["products"][2]) if chained else set())
    pairs = set(zip(lines.order_id, lines.product_id))
    out["order_items"] = load_table("order_items", intake["order_items"], pairs,
                                    {"order_id": order_ids, "product_id": product_ids}, int(lines.id.max()) + 1)
    return out
