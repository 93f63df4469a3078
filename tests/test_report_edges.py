"""Edge cases of the reports on a few built rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.helpers import assert_same
from tillsight.operators import ledger
from tillsight.operators import sales_reports as sr
from tillsight.operators.sessions import expire_sessions
from tillsight.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
MIDNIGHT = AS_OF.replace(hour=0)


def receipt(i, at, total="10.00", cashier=1, status="completed"):
    return (i, f"GEN-{i}", cashier, Decimal(total), Decimal(0), Decimal(0), Decimal(total), status, at, at)


def line(i, sale, product, name, n):
    return (i, sale, product, None, name, n, Decimal(1), Decimal(0), Decimal(n))


def payment(i, sale, method):
    return (i, sale, method, Decimal(5), "completed", None, None, None, None, None, AS_OF, AS_OF)


@pytest.fixture(scope="module")
def make(spark):
    return lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def staff(make):
    return make("staff", [(1, "ann", "Ann", "cashier", True, AS_OF, AS_OF), (2, "bo", "Bo", "cashier", False, AS_OF, AS_OF),
                          (3, "cy", "Cy", "admin", True, AS_OF, AS_OF)])


def test_recent_sales_have_one_row_per_payment(make, staff):
    receipts = make("receipts", [receipt(1, AS_OF), receipt(2, AS_OF - DAY), receipt(2, AS_OF - DAY), receipt(3, AS_OF + DAY)])
    rows = sr.recent_sales(receipts, staff, make("payments", [payment(1, 1, "cash"), payment(2, 1, "card")]), AS_OF, 20).collect()
    assert [r.payment_method for r in rows[:2]] in (["cash", "card"], ["card", "cash"])
    assert len(rows) == 3 and rows[2].payment_method is None


def test_renamed_products_and_lines_without_product(make):
    receipts = make("receipts", [receipt(1, AS_OF), receipt(2, MIDNIGHT - 30 * DAY), receipt(3, MIDNIGHT - 30 * DAY - dt.timedelta(seconds=1))])
    lines = make("receipt_lines", [line(1, 1, 7, "Old", 3), line(2, 1, 7, "New", 2), line(3, 2, 7, "Old", 1), line(4, 3, 7, "Old", 50),
                                   line(5, 1, None, "Loose", 4), line(6, 2, None, "Loose", 4)])
    rows = sr.top_products(lines, receipts, AS_OF, 10).collect()
    assert [(r.product_id, r.product_name, r.quantity_sold) for r in rows] == [(None, "Loose", 8), (7, "Old", 4), (7, "New", 2)]


def test_cashiers_without_sales_and_sessions_that_just_ended(make, staff):
    session = lambda i, user, ends: (i, user, AS_OF - DAY / 2, AS_OF, ends, None, None)
    sessions = make("staff_sessions", [session(1, 1, AS_OF), session(2, 3, AS_OF + DAY), session(3, 3, AS_OF + DAY), session(3, 3, AS_OF + DAY)])
    receipts = make("receipts", [receipt(1, MIDNIGHT), receipt(2, MIDNIGHT - dt.timedelta(microseconds=1)), receipt(3, AS_OF, status="pending")])
    rows = [tuple(r) for r in sr.cashier_performance(staff, receipts, sessions, AS_OF).collect()]
    assert rows == [(1, "ann", "Ann", True, 1, Decimal("10.00"), False), (2, "bo", "Bo", False, 0, Decimal("0.00"), False)]
    assert tuple(sr.active_users(sessions, staff, AS_OF).first()) == (2, 0)
    assert expire_sessions(sessions, AS_OF).first().asDict() == {"removed": 0, "live": 2, "kept": 3}


def test_empty_tables_give_zeros(make):
    none = {n: make(n, []) for n in ("products", "receipts", "staff_sessions", "staff")}
    row = sr.admin_summary(none["products"], none["receipts"], none["staff_sessions"], none["staff"], AS_OF).collect()
    assert len(row) == 1 and set(row[0]) == {0}


def test_stockout_periods_work_out_balances_once(spark, scratch):
    hours = lambda n: None if n is None else MIDNIGHT + dt.timedelta(hours=n)
    moves = [(1, 1, 5, 0), (2, 1, -5, 1), (2, 1, -5, 1), (3, 1, None, 2), (4, 1, -2, 30), (5, 1, 4, 31), (6, 1, -2, 32),
             (7, None, -1, 0), (8, None, 3, 5), (9, 0, -1, 0), (10, 0, 1, 40), (11, 2, 3, None), (12, 2, -3, 1)]
    path = os.path.join(scratch, "movements")
    spark.createDataFrame([(i, p, q, hours(h)) for i, p, q, h in moves],
                          "id long, product_id long, quantity int, created_at timestamp").write.parquet(path)
    periods = ledger.stockout_periods(spark.read.parquet(path))
    # A movement without a time counts first. Movements without a product have a period that nothing ends.
    assert_same(periods.collect(), [(1, hours(1), hours(31), -2), (1, hours(32), None, 0), (2, hours(1), None, 0),
                                    (0, hours(0), None, -1), (None, hours(0), None, -1)])
    # Periods come from the stored rows of low stock, not from all movements once more.
    assert not [f for f in periods.inputFiles() if path in f]
