"""Streams delivered in several files, the latest months first, and restarted from their checkpoint
give the batch result."""

import glob
import os
import shutil

import pytest

from tests.helpers import assert_same, duck
from tillsight.plans.reference_sql import reference_sql
from tillsight.streaming import live
from tillsight.streaming.io import run_to_end

STREAM_TABLES = ["receipts", "receipt_lines", "stock_movements", "audit_logs", "staff_sessions", "payments"]
STATIC_TABLES = ["staff", "products"]
STREAMS = {
    "live_sales": (live.start_live_sales, live.read_live_sales),
    "dedup_receipts": (live.start_dedup_receipts, live.read_dedup_receipts),
    "live_rolling_top": (live.start_live_rolling_top, live.read_live_rolling_top),
    "live_stock": (live.start_live_stock, live.read_live_stock),
    "fixed_expiry_sessions": (live.start_fixed_expiry_sessions, live.read_fixed_expiry_sessions),
    "user_activity_sessions": (live.start_user_activity_sessions, live.read_user_activity_sessions),
    "live_low_stock_alerts": (live.start_live_low_stock_alerts, live.read_live_low_stock_alerts),
    "payment_match": (live.start_payment_match, live.read_payment_match),
}


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    """Each stream table cut into six part files in file (arrival) order; copies far apart in the
    file land in different parts."""
    from pyspark.sql import functions as F
    from tillsight.sources import load
    src = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path_factory.mktemp("parts"))
    for name in STREAM_TABLES:
        (load(spark, src, name).coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
         .repartitionByRange(6, "_pos").sortWithinPartitions("_pos").drop("_pos")
         .write.parquet(os.path.join(out, name)))
    return src, out


def deliver(parts_dir, src, dest, half):
    for name in STREAM_TABLES:
        files = sorted(glob.glob(os.path.join(parts_dir, name, "part-*.parquet")))
        # Last files first: nearly every later row is months behind the newest one seen.
        chosen = (files[3:] if half == 1 else files[:3])[::-1]
        target = os.path.join(dest, f"{name}.parquet")
        os.makedirs(target, exist_ok=True)
        for i, f in enumerate(chosen):
            copied = shutil.copyfile(f, os.path.join(target, os.path.basename(f)))
            # The file source takes files in modification-time order: make it the order chosen.
            stamp = 1_700_000_000 + half * 100 + i
            os.utime(copied, (stamp, stamp))
    for name in STATIC_TABLES if half == 1 else ():
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_restart_matches_batch(spark, parts, tmp_path, name):
    src, parts_dir = parts
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(root)
    start, read = STREAMS[name]
    for half in (1, 2):
        deliver(parts_dir, src, root, half)
        queries = start(spark, root, out, trigger={"availableNow": True}, max_files=1)
        for q in queries if isinstance(queries, list) else [queries]:
            run_to_end(q)
    got = read(spark, out).collect()
    want = duck(root).execute(reference_sql(name)).fetchall()
    assert_same(got, want, name)
