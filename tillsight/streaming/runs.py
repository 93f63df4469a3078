"""Run a stream over everything in a folder (trigger availableNow) and return its final result.

These are the packaged forms of the live streams: the checkpoint and sink go to a fresh folder
under the shared folder, so every run starts from nothing and ends with the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import run_dir
from tillsight.streaming import live
from tillsight.streaming.io import run_to_end

ONCE = {"availableNow": True}


def _run(spark, root, start, read, label):
    out = run_dir(spark, label)
    queries = start(spark, root, out, trigger=ONCE)
    for q in queries if isinstance(queries, list) else [queries]:
        run_to_end(q)
    return read(spark, out)


def live_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed receipts per UTC day, from the receipts stream."""
    return _run(spark, root, live.start_live_sales, live.read_live_sales, "live_sales")


def dedup_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt once, from the receipts stream."""
    return _run(spark, root, live.start_dedup_receipts, live.read_dedup_receipts, "dedup_receipts")


def live_rolling_top(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products per sliding 30-day window, from the lines and receipts streams."""
    return _run(spark, root, live.start_live_rolling_top, live.read_live_rolling_top, "rolling_top")


def live_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock per product, from the ledger stream."""
    return _run(spark, root, live.start_live_stock, live.read_live_stock, "live_stock")


def fixed_expiry_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions per role and hour, from the sessions stream."""
    return _run(spark, root, live.start_fixed_expiry_sessions, live.read_fixed_expiry_sessions, "hourly_sessions")


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per staff member, from the audit stream."""
    return _run(spark, root, live.start_user_activity_sessions, live.read_user_activity_sessions, "activity")


def live_low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts, from the ledger stream."""
    return _run(spark, root, live.start_live_low_stock_alerts, live.read_live_low_stock_alerts, "alerts")


def payment_match(spark: SparkSession, root: str) -> DataFrame:
    """Mobile-money requests matched with confirmations, from the payments stream."""
    return _run(spark, root, live.start_payment_match, live.read_payment_match, "mpesa")
