"""Approximate figures within their stated bounds of the exact ones; forecast on held-out weeks."""

import datetime as dt
import os

import pytest

from tests.helpers import duck
from tillsight.operators import forecast, sketches
from tillsight.sources import load

SOLD = """
WITH r AS (SELECT DISTINCT id, created_at FROM receipts WHERE status = 'completed'),
     l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM receipt_lines WHERE product_id IS NOT NULL)
SELECT l.*, CAST(timezone('UTC', r.created_at) AS DATE) AS d FROM l JOIN r ON r.id = l.sale_id
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_distinct_products_within_5_percent(spark, root):
    got = {r.sale_date: r for r in sketches.approx_daily_distinct_products(
        load(spark, root, "receipt_lines"), load(spark, root, "receipts")).collect()}
    exact = duck(root).execute(f"SELECT d, count(DISTINCT product_id), count(DISTINCT sale_id) FROM ({SOLD}) GROUP BY d").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, n, receipts in exact:
        assert abs(got[d].distinct_products - n) <= 0.05 * n
        assert got[d].receipts == receipts


def test_basket_quantiles_rank_error(spark, root):
    got = sketches.basket_value_quantiles(load(spark, root, "receipts")).collect()
    con = duck(root)
    totals = con.execute("""SELECT date_trunc('month', timezone('UTC', created_at))::DATE, total_amount
                            FROM (SELECT DISTINCT id, created_at, total_amount FROM receipts WHERE status = 'completed')""").fetchall()
    by_month = {}
    for m, v in totals:
        by_month.setdefault(m, []).append(v)
    assert {r.month_start for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month_start])
        assert r.receipts == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            frac = sum(1 for x in values if x <= v) / len(values)
            assert abs(frac - q) <= 0.01 + 1.0 / len(values)


def test_heavy_hitters(spark, root):
    got = {r.product_id: r.approx_units for r in sketches.approx_top_products(
        load(spark, root, "receipt_lines"), load(spark, root, "receipts")).collect()}
    exact = dict(duck(root).execute(f"SELECT product_id, sum(quantity) FROM ({SOLD}) GROUP BY 1").fetchall())
    n = sum(exact.values())
    for pid, units in exact.items():
        if units >= 0.01 * n:
            assert pid in got
        if units < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_distinct_payers_within_5_percent(spark, root):
    got = {r.month_start: r for r in sketches.approx_distinct_payers(load(spark, root, "payments")).collect()}
    exact = duck(root).execute("""
        WITH p AS (SELECT DISTINCT id, created_at, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d
                   FROM payments WHERE payment_method = 'mpesa' AND status = 'completed' AND phone_number IS NOT NULL),
             c AS (SELECT id, created_at,
                          CASE WHEN length(d) = 10 AND d LIKE '0%' THEN '254' || substr(d, 2)
                               WHEN length(d) = 9 AND d LIKE '7%' THEN '254' || d
                               WHEN length(d) = 12 AND d LIKE '254%' THEN d END AS phone FROM p)
        SELECT date_trunc('month', timezone('UTC', created_at))::DATE, count(DISTINCT phone), count(*)
        FROM c WHERE phone IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for m, n, payments in exact:
        assert abs(got[m].payers - n) <= 0.05 * n
        assert got[m].payments == payments


@pytest.mark.parametrize("cutoff", [dt.datetime(2026, 6, 23, 12, tzinfo=dt.timezone.utc),
                                    dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)])
def test_forecast_on_held_out_week(spark, data_dir, cutoff):
    """Squared error on the week after the cutoff beats predicting nothing and repeating last week."""
    root = os.path.join(data_dir, "sf0.1")
    lines, receipts = load(spark, root, "receipt_lines"), load(spark, root, "receipts")
    rows = forecast.demand_forecast(lines, receipts, load(spark, root, "products"),
                                    load(spark, root, "stock_movements"), cutoff).collect()
    fc = {r.product_id: r.forecast_units for r in rows}
    last = {r.product_id: r.last_7d_units for r in rows}
    actual = {r.product_id: r.units for r in forecast.weekly_units(
        lines, receipts, cutoff + dt.timedelta(days=7), 1).collect()}
    products = set(fc) | set(actual)

    def mse(f):
        return sum((f.get(p, 0) - actual.get(p, 0)) ** 2 for p in products) / len(products)

    assert mse(fc) < 0.8 * mse({})
    assert mse(fc) < mse(last)
