"""Report parameters: clamping, empty inputs, keyset paging, odd built rows."""

import datetime as dt
from decimal import Decimal


from tillsight.functions.params import clamp
from tillsight.operators import catalog, sales_reports as sr
from tillsight.sources.schemas import PRODUCTS, RECEIPTS, STAFF, STAFF_SESSIONS

UTC = dt.timezone.utc
T = dt.datetime(2026, 6, 30, 12, tzinfo=UTC)


def test_clamp():
    assert clamp(None, 7, 1, 90) == 7 and clamp(0, 7, 1, 90) == 1 and clamp(91, 7, 1, 90) == 90


def receipt(i, at, status="completed", amount="10.00", cashier=2):
    a = Decimal(amount)
    return (i, f"GEN-{at:%Y%m%d%H%M%S}-1{i:03d}", cashier, a, Decimal("0.00"), Decimal("0.00"), a, status, at, at)


def test_empty_tables_give_zero_figures(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    row = sr.admin_summary(empty(PRODUCTS), empty(RECEIPTS), empty(STAFF_SESSIONS), empty(STAFF), T).first()
    assert tuple(row) == (0, 0, Decimal("0.00"), 0, 0, 0)
    assert tuple(sr.active_users(empty(STAFF_SESSIONS), empty(STAFF), T).first()) == (0, 0)
    dense = sr.sales_summary_dense(empty(RECEIPTS), T, 3).collect()
    assert [r.transactions for r in dense] == [0, 0, 0]


def test_day_boundaries_and_repeats(spark):
    midnight = dt.datetime(2026, 6, 30, tzinfo=UTC)
    rows = [receipt(1, midnight), receipt(1, midnight), receipt(2, midnight - dt.timedelta(microseconds=1)),
            receipt(3, T), receipt(4, T + dt.timedelta(seconds=1)), receipt(5, midnight, status="Completed"),
            receipt(6, dt.datetime(2026, 5, 31, tzinfo=UTC)), receipt(7, dt.datetime(2026, 5, 30, 23, tzinfo=UTC))]
    r = spark.createDataFrame(rows, RECEIPTS)
    got = {x.sale_date: x.transactions for x in sr.sales_summary(r, T, 1).collect()}
    assert got == {dt.date(2026, 6, 30): 2}   # midnight row once, as_of inclusive, later excluded
    got7 = {x.sale_date: x.transactions for x in sr.sales_summary(r, T, 0).collect()}
    assert got7 == got                          # days below 1 clamp to 1


def test_keyset_page_continues_offset_page(spark):
    staff = spark.createDataFrame([(1, "boss", "Boss", "admin", True, T, T)], STAFF)
    rows = [receipt(i, T - dt.timedelta(minutes=i // 2)) for i in range(1, 30)]
    r = spark.createDataFrame(rows, RECEIPTS)
    first = sr.sales_history_page(r, staff, 1, T, limit=10).collect()
    second = sr.sales_history_page(r, staff, 1, T, limit=10, offset=10).collect()
    keyset = sr.sales_history_page(r, staff, 1, T, limit=10, after=(first[-1].created_at.replace(tzinfo=UTC),
                                                                   first[-1].id)).collect()
    assert [x.id for x in keyset] == [x.id for x in second]
    unknown = sr.sales_history_page(r, staff, 99, T).collect()
    assert unknown == []


def test_search_wildcards_and_empty(spark):
    # Made-up catalogue rows for the test.
    p = spark.createDataFrame([
        (1, "600", "Milk 50% extra", None, Decimal("1.00"), Decimal("2.00"), 1, 1, None, "piece", True, None, T, T),
        (2, "601", "Bread", None, Decimal("1.00"), Decimal("2.00"), 1, 1, None, "piece", True, None, T, T),
        (3, "602", "MILK", None, Decimal("1.00"), Decimal("2.00"), 1, 1, None, "piece", False, None, T, T),
    ], PRODUCTS)
    assert [x.id for x in catalog.product_search(p, "%").collect()] == [2, 1]
    assert [x.id for x in catalog.product_search(p, "  milk ").collect()] == [1]
    assert catalog.product_search(p, "   ").collect() == []
    assert [x.id for x in catalog.product_search(p, "b_ead").collect()] == [2]
