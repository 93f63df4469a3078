"""The sales fact table: cents of built receipts, and loads in several batches."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.operators.sale_lines import sales_facts
from tillsight.plans import jobs
from tillsight.sources import load
from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.sinks import read_latest


def test_cents_add_up(spark):
    at = dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc)
    totals = {1: "10.00", 2: "0.05", 3: "7.00", 4: "9.99", 5: "99999999.99"}
    receipts = spark.createDataFrame([(i, f"r{i}", 1, Decimal(t), Decimal(0), Decimal(0), Decimal(t), "completed", at, at) for i, t in totals.items()]
                                     + [(6, "r6", 1, Decimal(5), Decimal(0), Decimal(0), Decimal("5.00"), "pending", at, None)], SCHEMAS["receipts"])
    prices = {1: ["3.00", "3.00", "3.00"], 2: ["0.00", "0.00", "0.00"], 3: [], 4: ["10.00", "0.00"], 5: ["99999999.99"] * 3, 6: ["5.00"]}
    lines = [(10 * sale + i, sale, 7, None, "x", 1, Decimal(p), Decimal(0), Decimal(p)) for sale, ps in prices.items() for i, p in enumerate(ps)]
    rows = sales_facts(receipts, spark.createDataFrame(lines + lines[:2], SCHEMAS["receipt_lines"])).orderBy("sale_id", "line_id").collect()
    found = {}
    for r in rows:
        assert r.sale_date == dt.date(2026, 3, 1)
        found.setdefault(r.sale_id, []).append(str(r.net_amount))
    assert found == {1: ["3.34", "3.33", "3.33"], 2: ["0.02", "0.02", "0.01"], 3: ["7.00"], 4: ["9.99", "0.00"], 5: ["33333333.33"] * 3}


def test_batches_equal_one_load(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    whole = jobs.build_sales_facts(spark, root, os.path.join(scratch, "one")).collect()
    receipts, out = load(spark, root, "receipts"), os.path.join(scratch, "two")
    for i in (1, 0, 1):  # receipts of all dates in both halves, and one half loaded again
        half = os.path.join(scratch, f"half{i}-{len(os.listdir(scratch))}")
        receipts.filter(F.col("id") % 2 == i).write.parquet(os.path.join(half, "receipts.parquet"))
        load(spark, root, "receipt_lines").write.parquet(os.path.join(half, "receipt_lines.parquet"))
        table = jobs.build_sales_facts(spark, half, out, batch=f"half{i}")
    assert sorted(map(repr, table.collect())) == sorted(map(repr, whole))


def test_relinked_lines_are_written_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    found = {r.line_id: r.product_id for r in jobs.relink_sale_lines(spark, root, scratch).collect()}
    before = {r.id: r for r in load(spark, root, "receipt_lines").collect()}
    after = read_latest(spark, os.path.join(scratch, "receipt_lines")).collect()
    assert len(after) == len(before) and any(found.values())
    for r in after:
        assert r.asDict() == before[r.id].asDict() | ({"product_id": found[r.id]} if found.get(r.id) else {})
