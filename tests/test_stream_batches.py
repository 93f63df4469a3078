"""Reading the log of a stream that took in many rows at once."""

import datetime as dt
import os
import re

import pytest

from tests.helpers import assert_same
from tillsight.streaming import live
from tillsight.streaming.io import read_batches, write_batch


def test_rows_of_a_large_batch_are_not_dealt_by_batch(spark, scratch):
    log = os.path.join(scratch, "log")
    for _ in range(2):  # the second is the same batch, replayed after a restart
        write_batch(spark.range(1000), log, 0)
    write_batch(spark.range(1000, 1010), log, 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log too large to be sent around
    try:
        rows = read_batches(spark, log, "id long")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in rows.collect()) == list(range(1010))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("read, log, schema", [
    (live.read_live_low_stock_alerts, "alert_log", live.ALERTS),
    (live.read_user_activity_sessions, "activity", live.ACTIVITY),
])
def test_results_of_a_large_batch_are_not_read_by_one_task(spark, scratch, read, log, schema):
    write_batch(spark.createDataFrame([], schema), os.path.join(scratch, log), 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in read(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_movements_of_a_busy_product_are_dealt_by_hour(spark, capsys):
    movements = spark.sql("select id, 1L product_id, int(if(id % 2 = 0, 5, -5)) quantity, "
                          "timestamp_seconds(id * 1200) created_at from range(12)")
    sums = movements.selectExpr("product_id", "date_trunc('hour', created_at) hour", "bigint(quantity) units", "1L movements")
    since = spark.sql("select 1L product_id, timestamp_seconds(3600) since, 0 minimum_stock")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        alerts = live.alerts_since(movements, sums, since)
        capsys.readouterr()
        alerts.explain("formatted")
        dealt = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
        keys = [by for columns, by in dealt if "quantity#" in columns]
        assert keys and all("hour#" in by for by in keys)
        assert sorted((r.movement_id, r.balance) for r in alerts.collect()) == [(i, 0) for i in (3, 5, 7, 9, 11)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_sellers_are_ranked_before_they_are_laid_out_by_window(spark, scratch):
    log = os.path.join(scratch, "rolling_units")
    first = dt.datetime(2025, 3, 1)
    # Products 1 to 3 by day: sold again after a gap, without a quantity, and in a later batch once more.
    batches = [[(0, 1, 5), (40, 1, 2), (3, 2, None), (3, 3, 4), (None, 3, 9)], [(0, 1, 1), (20, 2, 7), (21, 3, -4)]]
    for batch_id, rows in enumerate(batches):
        days = [(None if day is None else first + dt.timedelta(day), product, units) for day, product, units in rows]
        write_batch(spark.createDataFrame(days, live.DAY_UNITS), log, batch_id)
    want = []
    for start in range(-29, 41):
        units = {}
        for day, product, n in batches[0] + batches[1]:
            if day is not None and start <= day < start + 30:
                units.setdefault(product, []).append(n)
        sums = {p: sum(n for n in ns if n is not None) if any(n is not None for n in ns) else None for p, ns in units.items()}
        best = sorted(sums, key=lambda p: (sums[p] is None, -(sums[p] or 0), p))[:2]
        want += [(first + dt.timedelta(start), first + dt.timedelta(start + 30), i, p, sums[p]) for i, p in enumerate(best, 1)]
    got = live.read_live_rolling_top(spark, scratch, top=2)
    assert_same(got.collect(), want)
    # An Expand would copy every daily sum into its 30 windows.
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
