"""The live streams: daily sales, rolling top sellers, activity sessions, hourly session load,
stock on hand, low-stock alerts, mobile-money matching and receipt de-duplication.

Rows count once and count whenever they arrive: there is no lateness limit. Most streams leave that to
Spark's state: the ids seen, and one total per day, hour or product, which a late row changes like any
other. Each batch then writes the totals it changed, and the latest one counts. Top sellers pair two
tables and low-stock alerts depend on order; these two keep the rows themselves
(:func:`tillsight.streaming.io.accept`), and alerts are worked out again for the products of the batch,
from their earliest new movement on.

Each stream has a ``start_*`` function that runs it with its checkpoint, store and log below
``out_dir``, and a ``read_*`` function giving the result so far.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources import load
from tillsight.streaming.io import accept, read_batches, stream_table, write_batch

CONTINUOUS = {"processingTime": "30 seconds"}
ID_RANGE = 1_000_000  # ids in one partition of a store without days


def week_number(time: str) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / F.lit(7))


def _start(rows: DataFrame, out_dir: str, name: str, trigger: dict | None,
           each: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (rows.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
            .trigger(**(trigger or CONTINUOUS)).foreachBatch(each).start())


def _start_state(rows: DataFrame, out_dir: str, name: str, trigger: dict | None, mode: str) -> StreamingQuery:
    """Write what each batch adds to (mode append) or changes in (mode update) the result of ``rows``."""
    log = os.path.join(out_dir, name)
    return (rows.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
            .trigger(**(trigger or CONTINUOUS)).foreachBatch(lambda batch, batch_id: write_batch(batch, log, batch_id)).start())


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The latest total of each key in a log of changed totals."""
    log = read_batches(spark, path, schema)
    figures = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*figures), "batch_id").alias("t")).select(*keys, "t.*")


# ---------------------------------------------------------------- daily sales

LIVE_SALES = "window_start timestamp, window_end timestamp, transactions long, sales decimal(22,2)"


def day_sales(receipts: DataFrame) -> DataFrame:
    """Receipts and their total per UTC day."""
    return (receipts.groupBy(F.window("created_at", "1 day"))
            .agg(F.count("*").alias("transactions"), F.sum("total_amount").cast("decimal(22,2)").alias("sales"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "transactions", "sales"))


def start_live_sales(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Completed receipts per UTC day, updated every trigger (30 s by default)."""
    rows = (stream_table(spark, root, "receipts", max_files).filter(F.col("status") == "completed")
            .select("id", "created_at", "total_amount"))
    return _start_state(day_sales(rows.dropDuplicates(["id"])), out_dir, "live_sales", trigger, "update")


def read_live_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "live_sales"), LIVE_SALES, ["window_start", "window_end"])


# ---------------------------------------------------------------- receipt de-duplication

RECEIPTS = ("id long, receipt_number string, cashier_id long, total_amount decimal(12,2), status string, "
            "created_at timestamp, completed_at timestamp")


def start_dedup_receipts(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Append each receipt once, whenever its copies arrive."""
    rows = stream_table(spark, root, "receipts", max_files).select(
        "id", "receipt_number", "cashier_id", "total_amount", "status", "created_at", "completed_at")
    return _start_state(rows.dropDuplicates(["id"]), out_dir, "receipts_once", trigger, "append")


def read_dedup_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "receipts_once"), RECEIPTS).drop("batch_id")


# ---------------------------------------------------------------- rolling top sellers

DAY_UNITS = "day timestamp, product_id long, units long"


def start_live_rolling_top(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Units per (UTC day, product) of completed receipts' lines.

    Lines and receipts arrive in one stream, in any order and any time apart. Each batch pairs
    its new lines with all their receipts, and its new receipts with the lines already there.
    """
    lines = (stream_table(spark, root, "receipt_lines", max_files).filter(F.col("product_id").isNotNull())
             .select(F.lit("line").alias("kind"), "id", "sale_id", "product_id", "quantity"))
    receipts = (stream_table(spark, root, "receipts", max_files).filter(F.col("status") == "completed")
                .select(F.lit("receipt").alias("kind"), "id", F.col("id").alias("sale_id"), "created_at"))

    def each(batch: DataFrame, batch_id: int) -> None:
        new, before = accept(batch, os.path.join(out_dir, "rolling_rows"), batch_id, ["kind", "id"],
                             F.expr(f"sale_id div {ID_RANGE}"))

        def lines_of(rows: DataFrame) -> DataFrame:
            return rows.filter(F.col("kind") == "line").select("sale_id", "product_id", "quantity")

        def receipts_of(rows: DataFrame) -> DataFrame:
            return rows.filter(F.col("kind") == "receipt").select("sale_id", "created_at")

        sold = (lines_of(new).join(receipts_of(new.unionByName(before)), "sale_id")
                .unionByName(lines_of(before).join(receipts_of(new), "sale_id")))
        units = (sold.groupBy(F.date_trunc("day", "created_at").alias("day"), "product_id")
                 .agg(F.sum("quantity").cast("long").alias("units")))
        write_batch(units, os.path.join(out_dir, "rolling_units"), batch_id)

    return _start(lines.unionByName(receipts, allowMissingColumns=True), out_dir, "rolling_units", trigger, each)


def read_live_rolling_top(spark: SparkSession, out_dir: str, top: int = 10) -> DataFrame:
    """Top products of every 30-day window advancing by one UTC day.

    A product's units stay the same from window to window until one gains or loses a day on which it
    sold. Products are ranked first among those whose units hold for the same span of windows: who is
    beaten there is beaten in each of them. Only the top of every span is then laid out by window.
    """
    sums = read_batches(spark, os.path.join(out_dir, "rolling_units"), DAY_UNITS).filter(F.col("day").isNotNull())
    # A day joins the window that ends on it and leaves with the one that starts after it. Dealt by product
    # before that, each sum is sent once.
    changes = sums.repartition("product_id").withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1)))).withColumn(
        "start", F.when(F.col("change") == 1, F.date_sub("day", 29)).otherwise(F.date_add("day", 1)))
    so_far = Window.partitionBy("product_id").orderBy("start")
    known = F.sum(F.when(F.col("units").isNotNull(), F.col("change"))).over(so_far)
    spans = (changes.select("product_id", "start", F.lead("start").over(so_far).alias("until"),
                            F.sum("change").over(so_far).alias("days"),
                            F.when(known > 0, F.sum(F.col("change") * F.col("units")).over(so_far)).alias("units"))
             .filter((F.col("days") > 0) & (F.col("start") < F.col("until"))))

    def best(rows: DataFrame, *by: str) -> DataFrame:
        ranked = Window.partitionBy(*by).orderBy(F.desc("units"), F.asc("product_id"))
        return rows.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)

    windows = best(spans, "start", "until").select(
        F.explode(F.sequence("start", F.date_sub("until", 1))).alias("first_day"), "product_id", "units")
    return best(windows, "first_day").select(
        F.col("first_day").cast("timestamp").alias("window_start"),
        F.date_add("first_day", 30).cast("timestamp").alias("window_end"), F.col("rank").cast("int"), "product_id", "units")


# ---------------------------------------------------------------- stock on hand

STOCK = "product_id long, balance long, movements long, last_movement_at timestamp"


def start_live_stock(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Stock per product from the ledger."""
    rows = stream_table(spark, root, "stock_movements", max_files).select("id", "product_id", "quantity", "created_at")
    totals = rows.dropDuplicates(["id"]).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("balance"), F.count("*").alias("movements"), F.max("created_at").alias("last_movement_at"))
    return _start_state(totals, out_dir, "live_stock", trigger, "update")


def read_live_stock(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "live_stock"), STOCK, ["product_id"])


# ---------------------------------------------------------------- hourly session load

HOURLY = "role string, hour_start timestamp, sessions long, logins long"


def hourly_load(sessions: DataFrame) -> DataFrame:
    """Per (role, UTC hour): sessions overlapping the hour and logins inside it.

    A session spans a bounded number of hours (its fixed length), so the explode is bounded.
    """
    first = F.date_trunc("hour", "login_at")
    last = F.date_trunc("hour", F.col("expires_at") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = sessions.select("role", "login_at",
                            F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.groupBy("role", "hour_start").agg(
        F.count("*").alias("sessions"), F.count_if(F.date_trunc("hour", "login_at") == F.col("hour_start")).alias("logins"))


def start_fixed_expiry_sessions(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Sessions of active staff per role and hour, lasting from login to their fixed expiry."""
    staff = load(spark, root, "staff").filter(F.col("is_active")).select(F.col("id").alias("user_id"), "role").distinct()
    rows = (stream_table(spark, root, "staff_sessions", max_files).filter(F.col("expires_at") > F.col("login_at"))
            .select("id", "user_id", "login_at", "expires_at"))
    return _start_state(hourly_load(rows.dropDuplicates(["id"]).join(staff, "user_id")), out_dir, "hourly_sessions", trigger, "update")


def read_fixed_expiry_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "hourly_sessions"), HOURLY, ["role", "hour_start"])


# ---------------------------------------------------------------- activity sessions

ACTIVITY = "user_id long, hour timestamp, first timestamp, last timestamp, events long, actions array<string>"


def start_user_activity_sessions(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Activity of each staff member per UTC hour: first and last event, count, and actions.

    Events of one hour always belong to one session, so these figures are all that sessions need.
    """
    rows = (stream_table(spark, root, "audit_logs", max_files).filter(F.col("user_id").isNotNull())
            .select("id", "user_id", "action", "created_at"))
    hours = rows.dropDuplicates(["id"]).groupBy("user_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("events"), F.collect_set("action").alias("actions"))
    return _start_state(hours, out_dir, "activity", trigger, "update")


def read_user_activity_sessions(spark: SparkSession, out_dir: str, idle: str = "12 hours") -> DataFrame:
    """Bursts of actions separated by at least ``idle`` (an hour or more) without any."""

    hours = _latest(spark, os.path.join(out_dir, "activity"), ACTIVITY, ["user_id", "hour"])
    w = Window.partitionBy("user_id").orderBy("first")
    pause = F.expr(f"INTERVAL {idle}")
    opens = F.coalesce(F.col("first") >= F.lag("last").over(w) + pause, F.lit(True))
    numbered = hours.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(w))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), (F.max("last") + pause).alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_set("actions")))).cast("long").alias("actions")).drop("session")


# ---------------------------------------------------------------- low-stock alerts

HOUR_UNITS = "product_id long, hour timestamp, units long, movements long"
MOVEMENTS = "id long, product_id long, quantity int, created_at timestamp, part long"
ALERTS = ("movement_id long, product_id long, alert_at timestamp, balance long, minimum_stock int, "
          "since timestamp")


def alerts_since(movements: DataFrame, sums: DataFrame, since: DataFrame) -> DataFrame:
    """Alerts of the products in ``since``, each from its hour ``since`` on.

    ``sums`` holds every hour's units and number of movements. Movements meet their opening balance
    by product and hour: dealt by product alone, those of a busy product would all go to one task.
    """
    by_hour = (Window.partitionBy("product_id", "minimum_stock").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    opening = (sums.join(since, "product_id").groupBy("product_id", "minimum_stock", "since", "hour")
               .agg(F.sum("units").alias("units"), F.sum("movements").alias("movements"))
               .select("product_id", "minimum_stock", "since", "hour",
                       F.coalesce(F.sum("units").over(by_hour), F.lit(0)).alias("opening"),
                       F.sum("movements").over(by_hour).isNull().alias("first_hour"))
               .filter(F.col("hour") >= F.col("since")))
    moved = (movements.select("id", "product_id", "quantity", "created_at", F.date_trunc("hour", "created_at").alias("hour"))
             .join(opening, ["product_id", "hour"]))
    in_hour = Window.partitionBy("product_id", "hour").orderBy("created_at", "id")
    so_far = F.sum("quantity").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    balances = (moved.withColumn("balance", F.col("opening") + so_far)
                .withColumn("first", F.col("first_hour") & (F.row_number().over(in_hour) == 1)))
    low = F.col("balance") <= F.col("minimum_stock")
    fell = F.col("first") | (F.col("balance") - F.col("quantity") > F.col("minimum_stock"))
    return balances.filter(low & fell).select(
        F.col("id").alias("movement_id"), "product_id", F.col("created_at").alias("alert_at"), "balance", "minimum_stock")


def start_live_low_stock_alerts(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Alerts when a product's running balance falls to or below its minimum stock.

    Movements count in order of time, then id; those without a time are left out. A late movement
    shifts every later balance of its product: each batch reworks its products from the hour of
    their earliest new movement on, starting from hourly sums, and logs that hour (``since``) with
    the new alerts. The log's reader drops the earlier alerts it replaces.
    """
    products = load(spark, root, "products").select(F.col("id").alias("product_id"), "minimum_stock").distinct()
    rows = (stream_table(spark, root, "stock_movements", max_files).filter(F.col("created_at").isNotNull())
            .select("id", "product_id", "quantity", "created_at"))
    store, sums, log = (os.path.join(out_dir, f"alert_{kind}") for kind in ("rows", "sums", "log"))

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new, _ = accept(batch, store, batch_id, ["id"], week_number("created_at"))
        hour = F.date_trunc("hour", "created_at").alias("hour")
        write_batch(new.groupBy("product_id", hour).agg(F.sum("quantity").cast("long").alias("units"),
                                                        F.count("*").alias("movements")), sums, batch_id)
        since = (new.groupBy("product_id").agg(F.date_trunc("hour", F.min("created_at")).alias("since"))
                 .join(products, "product_id"))
        earliest = new.agg(F.min("part")).first()[0]
        alerts = alerts_since(read_batches(session, store, MOVEMENTS, F.col("part") >= F.lit(earliest)),
                              read_batches(session, sums, HOUR_UNITS), since)
        write_batch(alerts.unionByName(since.select("product_id", "since"), allowMissingColumns=True), log, batch_id)

    return _start(rows, out_dir, "alerts", trigger, each)


def read_live_low_stock_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_batches(spark, os.path.join(out_dir, "alert_log"), ALERTS)
    later = Window.partitionBy("product_id").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    return (log.withColumn("replaced_from", F.min("since").over(later))
            .filter(F.col("movement_id").isNotNull()
                    & (F.col("replaced_from").isNull() | (F.col("alert_at") < F.col("replaced_from"))))
            .select("movement_id", "product_id", "alert_at", "balance", "minimum_stock"))


# ---------------------------------------------------------------- mobile-money matching

PAYMENTS = "id long, checkout_id string, created_at timestamp, completed_at timestamp, mpesa_receipt_number string"


def start_payment_match(spark, root, out_dir, trigger=None, max_files=None) -> StreamingQuery:
    """Keep each mobile-money payment once: its request and, where there is one, its confirmation."""
    rows = (stream_table(spark, root, "payments", max_files)
            .filter((F.col("payment_method") == "mpesa") & F.col("mpesa_checkout_request_id").isNotNull())
            .select("id", F.col("mpesa_checkout_request_id").alias("checkout_id"), "created_at", "completed_at",
                    "mpesa_receipt_number"))
    return _start_state(rows.dropDuplicates(["id"]), out_dir, "mpesa_payments", trigger, "append")


def read_payment_match(spark: SparkSession, out_dir: str, within: str = "1 hour") -> DataFrame:
    """One row per request: 'matched' within the limit, 'late' beyond it, else 'unconfirmed'.

    A request's confirmation is the earliest one of its checkout id that is not before it. Requests
    and confirmations are read off one ordered pass per checkout id, without pairing them.
    """
    payments = read_batches(spark, os.path.join(out_dir, "mpesa_payments"), PAYMENTS)
    confirmation = F.struct("completed_at", "mpesa_receipt_number").alias("confirmation")
    events = (payments.select("checkout_id", "id", F.col("created_at").alias("time"))
              .unionByName(payments.filter(F.col("completed_at").isNotNull() & F.col("mpesa_receipt_number").isNotNull())
                           .select("checkout_id", F.col("completed_at").alias("time"), confirmation),
                           allowMissingColumns=True))
    # Latest first; at equal times the confirmation comes before the request it answers.
    w = (Window.partitionBy("checkout_id").orderBy(F.desc("time"), F.desc("confirmation"))
         .rowsBetween(Window.unboundedPreceding, 0))
    answer = F.when(F.col("time").isNotNull(), F.last("confirmation", ignorenulls=True).over(w))
    requests = events.withColumn("answer", answer).filter(F.col("confirmation").isNull())
    delay = F.unix_micros("answer.completed_at") - F.unix_micros("time")
    in_time = F.col("answer.completed_at") <= F.col("time") + F.expr(f"INTERVAL {within}")
    status = F.when(F.col("answer").isNull(), "unconfirmed").when(in_time, "matched").otherwise("late")
    return requests.select(F.col("id").alias("payment_id"), "checkout_id", status.alias("status"),
                           F.col("answer.mpesa_receipt_number").alias("mpesa_receipt_number"),
                           F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
