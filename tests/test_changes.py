"""Stock changes and catalogue requests against one-request-at-a-time models."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests import change_model
from tillsight.operators import products as P
from tillsight.operators import stock as S
from tillsight.sources import load
from tillsight.sources.schemas import PRODUCTS, PRODUCT_REQUESTS, STOCK_CHANGES

T0 = dt.datetime(2026, 6, 24, 9, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def product(pid, qty, barcode):
    return (pid, barcode, f"Item {pid}", None, Decimal("5.00"), Decimal("9.00"), qty, 5, "Food", "piece", True,
            None, T0, T0)


@pytest.fixture()
def catalogue(spark):
    return spark.createDataFrame([product(1, 5, "A1"), product(2, 0, "B2"), product(3, 2, " C3 "),
                                  product(4, 1, "D4")], PRODUCTS)


def test_apply_stock_built(spark, catalogue):
    rows = [
        (1, 1, -3, "damage", None, 9, at(1)), (2, 1, -3, "damage", None, 9, at(2)),   # second would go below 0
        (3, 1, 10, "purchase", None, 9, at(3)), (4, 1, -12, None, None, 9, at(4)),
        (5, 2, 0, "purchase", None, 9, at(5)), (6, None, 1, "purchase", None, 9, at(6)),
        (7, 2, 1, "restock", None, 9, at(7)), (8, 99, 1, "purchase", None, 9, at(8)),
        (9, 2, -1, "", None, 9, at(9)), (10, 2, 4, "Purchase", None, 9, at(10)),
        (11, 4, -1, "sale", None, 9, at(11)), (12, 4, -1, "adjustment", None, 9, at(11)),
        (13, 3, -2, "return", None, 9, at(12)), (14, 3, 1, "return", None, 9, at(12)),
    ]
    changes = spark.createDataFrame(rows, STOCK_CHANGES)
    check_stock(changes, catalogue)


def check_stock(changes, products):
    want = change_model.apply_stock([r.asDict() for r in changes.collect()], [r.asDict() for r in products.collect()])
    cols = ("change_id", "product_id", "movement_type", "quantity", "status", "quantity_before", "quantity_after")
    got = {r.change_id: tuple(r)[1:] for r in S.apply_stock(changes, products).select(*cols).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_stock_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    check_stock(load(spark, root, "stock_changes"), load(spark, root, "products"))


def req(rid, op, minutes, pid=None, present=(), **values):
    cols = dict(barcode=None, name=None, description=None, category=None, unit=None, buying_price=None,
                selling_price=None, quantity=None, minimum_stock=None, is_active=None)
    cols.update(values)
    return (rid, op, pid, cols["barcode"], cols["name"], cols["description"], cols["category"], cols["unit"],
            cols["buying_price"], cols["selling_price"], cols["quantity"], cols["minimum_stock"], cols["is_active"],
            list(present), 9, at(minutes))


@pytest.fixture()
def requests_df(spark):
    rows = [
        req(1, "update", 1, 1, ["barcode"], barcode="B2"),                 # taken by product 2
        req(2, "update", 2, 2, ["barcode"], barcode="Z9"),                 # frees B2
        req(3, "update", 3, 1, ["barcode", "name"], barcode="B2", name=""),  # now free; empty name unchanged
        req(4, "update", 4, 3, ["selling_price", "category"], selling_price=None, category=""),
        req(5, "update", 5, 3, ["buying_price"], buying_price=Decimal("-1.00")),
        req(6, "update", 6, 77, ["name"], name="ghost"),
        req(7, "update", 7, 4, ["is_active", "unit"], is_active=None, unit=None),
        req(8, "update", 8, 4, ["minimum_stock"], minimum_stock=None, barcode="ignored"),
        req(9, "create", 9, None, [], barcode=" N1 ", name="New one", quantity=3),
        req(10, "create", 10, None, [], barcode="N1", name="Again"),        # duplicate of an earlier create
        req(11, "create", 11, None, [], barcode="C3", name="Shop"),        # stored ' C3 ' is not 'C3'
        req(12, "create", 12, None, [], barcode="", name="x"),
        req(13, "create", 13, None, [], barcode="Q", name="q", selling_price=Decimal("-2.00")),
        req(14, "create", 14, None, [], barcode="Z9", name="late"),         # Z9 held by product 2
        req(15, "deactivate", 15, 2, []),
        req(16, "deactivate", 16, 55, []),
        req(17, "update", 17, 2, ["barcode"], barcode="A1"),               # A1 was released by product 1
        req(18, "create", 18, None, [], barcode="M", name="m", minimum_stock=0, unit=""),
    ]
    return spark.createDataFrame(rows, PRODUCT_REQUESTS)


def model(requests, products, ops):
    return change_model.apply_requests([r.asDict() for r in requests.collect()],
                                       [r.asDict() for r in products.collect()], ops)


def test_patch_products_built(spark, catalogue, requests_df):
    check_patch(requests_df, catalogue)


def check_patch(requests, products):
    _, prods = model(requests, products, ("update",))
    cols = ["id", "barcode", "name", "description", "buying_price", "selling_price", "quantity", "minimum_stock",
            "category", "unit", "is_active", "updated_at"]
    want = {k: tuple(p[c] for c in cols) for k, p in prods.items()}
    got = {r.id: tuple(r) for r in P.patch_products(requests, products).collect()}
    assert got == want


def test_create_products_built(spark, catalogue, requests_df):
    check_create(requests_df, catalogue)


def check_create(requests, products):
    status, _ = model(requests, products, ("create",))
    got = {r.request_id: r.status for r in P.create_products(requests, products).collect()}
    assert got == status


def test_deactivate_built(spark, catalogue, requests_df):
    status, _ = model(requests_df, catalogue, ("deactivate",))
    got = {r.request_id: r.status for r in P.deactivate_products(requests_df, catalogue).collect()}
    assert got == status


def test_combined_built(spark, catalogue, requests_df):
    check_combined(requests_df, catalogue)


def check_combined(requests, products):
    status, prods = model(requests, products, ("create", "update", "deactivate"))
    res = P.apply_requests(requests, products)
    got = {r.request_id: r.ok for r in res.requests.collect()}
    assert got == {k: v in ("created", "applied", "deactivated") for k, v in status.items()}
    # New products are told apart by barcode: their ids are free, but for those that exist or are asked for.
    known = {r.id for r in products.select("id").collect()}
    named = {r.product_id for r in requests.select("product_id").collect()}
    after = res.products.collect()
    cat = {r.id if r.id in known else r.barcode: (r.barcode, r.name, r.is_active, r.quantity) for r in after}
    assert cat == {k if k in known else p["barcode"]: (p["barcode"], p["name"], p["is_active"], p["quantity"]) for k, p in prods.items()}
    new = [r.id for r in after if r.id not in known]
    assert len(set(new)) == len(new) == len(prods) - len(known) and not named & set(new)


def test_popular_barcode(spark, catalogue):
    # 600 requests compete for one barcode, which its holders give up now and then.
    rows = []
    for i in range(1, 601):
        if i % 5 == 0:
            rows.append(req(i, "create", i // 3, None, [], barcode="HOT", name=f"New {i}"))
        else:
            code = "HOT" if i % 3 else f"own-{i}"
            rows.append(req(i, "update", i // 3, 1 + i % 4, ["barcode"], barcode=code))
    check_combined(spark.createDataFrame(rows, PRODUCT_REQUESTS), catalogue)


def test_deactivation_names_product_of_its_time(spark, catalogue):
    rows = [req(1, "update", 1, 1, ["name"], name="Second name"), req(2, "deactivate", 2, 1),
            req(3, "update", 3, 1, ["name"], name="Third name"), req(4, "deactivate", 4, 2)]
    audit = P.apply_requests(spark.createDataFrame(rows, PRODUCT_REQUESTS), catalogue).audit.collect()
    assert {r.entity_id: r.description for r in audit} == {1: "Deactivated product Second name",
                                                           2: "Deactivated product Item 2"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    requests, products = load(spark, root, "product_requests"), load(spark, root, "products")
    check_patch(requests, products)
    check_create(requests, products)
    check_combined(requests, products)
