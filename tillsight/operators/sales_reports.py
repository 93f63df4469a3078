"""Dashboard and sales reports over receipts, lines, payments, staff and sessions.

All reports take an explicit ``as_of`` instant in place of the current time, so a figure can be
reproduced; rows dated after ``as_of`` are invisible to it. Repeated deliveries of a row (equal
ids) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.params import clamp, day_start, instant, ts, utc_date, utc_day
from tillsight.operators.common import (completed_between, lines_of_receipts, top_distinct,
                                        zero_if_null)
from tillsight.operators.running import hour_bucket, running

DEC = "decimal(22,2)"


def _today_bounds(as_of):
    t = instant(as_of)
    return day_start(t.date()), t


def completed_since(receipts: DataFrame, since, as_of) -> DataFrame:
    """Completed receipts with since <= created_at <= as_of, one row per id."""
    return (completed_between(receipts, ts(since), ts(as_of))
            .select("id", "receipt_number", "cashier_id", "total_amount", "created_at")
            .distinct())


def sales_summary(receipts: DataFrame, as_of, days: int | None = 7) -> DataFrame:
    """Completed sales per UTC day over the last ``days`` days (1..90) up to as_of.

    Days without sales are absent. The range filter stays on the bare timestamp so it prunes
    at the scan; the day is computed after.
    """
    n = clamp(days, 7, 1, 90)
    start = day_start(utc_day(as_of) - dt.timedelta(days=n - 1))
    r = (completed_between(receipts, F.lit(start), ts(as_of))
         .select("id", "created_at", "total_amount").distinct())
    return (r.groupBy(utc_date("created_at").alias("sale_date"))
            .agg(F.count("*").cast("int").alias("transactions"),
                 F.sum("total_amount").cast(DEC).alias("sales"))
            .orderBy("sale_date"))


def sales_summary_dense(receipts: DataFrame, as_of, days: int | None = 7) -> DataFrame:
    """Like :func:`sales_summary`, with a zero row for every day of the range."""
    n = clamp(days, 7, 1, 90)
    today = utc_day(as_of)
    spark = receipts.sparkSession
    # The calendar has at most 90 rows, a bound fixed by the clamp above.
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(today - dt.timedelta(days=n - 1)), F.lit(today))).alias("sale_date"))
    daily = sales_summary(receipts, as_of, n)
    return (calendar.join(F.broadcast(daily), "sale_date", "left")
            .select("sale_date",
                    F.coalesce("transactions", F.lit(0)).cast("int").alias("transactions"),
                    zero_if_null(F.col("sales")).alias("sales"))
            .orderBy("sale_date"))


def live_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions with login_at <= as_of < expires_at, one row per session id."""
    t = ts(as_of)
    return (sessions.filter((F.col("login_at") <= t) & (F.col("expires_at") > t))
            .distinct())


def _live_by_role(sessions: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    s = live_sessions(sessions, as_of).select("id", F.col("user_id"))
    u = staff.filter(F.col("is_active")).select(F.col("id").alias("user_id"), "role")
    return s.join(u, "user_id")


def active_users(sessions: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """Live sessions of active staff by role at as_of (sessions, not people)."""
    live = _live_by_role(sessions, staff, as_of)
    return live.agg(F.count_if(F.col("role") == "admin").alias("admins"),
                    F.count_if(F.col("role") == "cashier").alias("cashiers"))


def admin_summary(products: DataFrame, receipts: DataFrame, sessions: DataFrame,
                  staff: DataFrame, as_of) -> DataFrame:
    """Headline figures at as_of: catalogue size and stock, today's completed sales, live
    cashier and admin sessions. One row; every figure is 0 when nothing qualifies.

    One aggregate per source table, combined as scalar subqueries of a one-row frame.
    """
    start, end = _today_bounds(as_of)
    catalogue = products.filter(F.col("is_active")).agg(
        F.count("*").alias("total_products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_stock"))
    today = (completed_between(receipts, F.lit(start), F.lit(end))
             .select("id", "total_amount").distinct()
             .agg(zero_if_null(F.sum("total_amount")).alias("today_sales"),
                  F.count("*").alias("today_transactions")))
    users = active_users(sessions, staff, as_of)
    one = products.sparkSession.range(1)
    return one.select(
        catalogue.select("total_products").scalar().alias("total_products"),
        catalogue.select("total_stock").scalar().alias("total_stock"),
        today.select("today_sales").scalar().alias("today_sales"),
        today.select("today_transactions").scalar().alias("today_transactions"),
        users.select("cashiers").scalar().alias("active_cashiers"),
        users.select("admins").scalar().alias("active_admins"))


def top_products(lines: DataFrame, receipts: DataFrame, as_of, limit: int | None = 10) -> DataFrame:
    """Best sellers by units over the 31 UTC dates ending at as_of's date.

    Grouped by (product_id, product_name) exactly as printed on the line, so a renamed product
    gives two rows and null product ids form one group.
    """
    n = clamp(limit, 10, 1, 50)
    start = day_start(utc_day(as_of) - dt.timedelta(days=30))
    r = (completed_between(receipts, F.lit(start), ts(as_of)).select("id").distinct())
    ln = lines_of_receipts(lines.select("id", "sale_id", "product_id", "product_name", "quantity",
                                        "total_price"), r, [])
    return (ln.groupBy("product_id", "product_name")
            .agg(F.sum("quantity").cast("int").alias("quantity_sold"),
                 F.sum("total_price").cast(DEC).alias("revenue"))
            .orderBy(F.desc("quantity_sold"), F.desc("revenue"), F.asc_nulls_last("product_id"),
                     F.asc("product_name"))
            .limit(n))


def low_stock(products: DataFrame, limit: int = 100) -> DataFrame:
    """Active products with quantity <= minimum_stock, lowest first (name by bytes, then id)."""
    return (products.filter(F.col("is_active") & (F.col("quantity") <= F.col("minimum_stock")))
            .select("id", "barcode", "name", "quantity", "minimum_stock", "selling_price", "category")
            .orderBy("quantity", "name", "id").limit(limit))


def recent_sales(receipts: DataFrame, staff: DataFrame, payments: DataFrame, as_of,
                 limit: int | None = 20) -> DataFrame:
    """Latest receipts (any status) with cashier and payment, one row per payment.

    Every receipt gives at least one row after the payment fan-out, so the first ``limit`` rows
    come from the first ``limit`` receipts: those are taken first, then joined.
    """
    n = clamp(limit, 20, 1, 100)
    r = receipts.filter(F.col("created_at") <= ts(as_of)).select(
        "id", "receipt_number", "total_amount", "status", "created_at", "cashier_id")
    head = top_distinct(r, "id", [F.desc("created_at"), F.desc("id")], n)
    pay = payments.select(F.col("sale_id").alias("id"), F.col("id").alias("payment_id"),
                          "payment_method", F.col("status").alias("payment_status"))
    pay = pay.join(F.broadcast(head.select("id")), "id", "left_semi").distinct()
    cashier = staff.select(F.col("id").alias("cashier_id"), F.col("username").alias("cashier_username"),
                           F.col("full_name").alias("cashier_name"))
    return (head.join(cashier, "cashier_id", "left").join(pay, "id", "left")
            .select("id", "receipt_number", "total_amount", "status", "created_at",
                    "cashier_username", "cashier_name", "payment_id", "payment_method", "payment_status")
            .orderBy(F.desc("created_at"), F.desc("id"), F.asc_nulls_last("payment_id"))
            .limit(n))


def cashier_performance(staff: DataFrame, receipts: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Every cashier (active or not) with today's completed sales and a live-session flag."""
    start, end = _today_bounds(as_of)
    today = (completed_between(receipts, F.lit(start), F.lit(end))
             .select("id", "cashier_id", "total_amount").distinct()
             .groupBy(F.col("cashier_id").alias("id"))
             .agg(F.count("*").cast("int").alias("today_transactions"),
                  F.sum("total_amount").alias("today_sales")))
    online = live_sessions(sessions, as_of).select(F.col("user_id").alias("id")).distinct() \
        .withColumn("currently_logged_in", F.lit(True))
    return (staff.filter(F.col("role") == "cashier")
            .select("id", "username", "full_name", "is_active")
            .join(today, "id", "left").join(online, "id", "left")
            .select("id", "username", "full_name", "is_active",
                    F.coalesce("today_transactions", F.lit(0)).cast("int").alias("today_transactions"),
                    zero_if_null(F.col("today_sales")).alias("today_sales"),
                    F.coalesce("currently_logged_in", F.lit(False)).alias("currently_logged_in"))
            .orderBy(F.desc("today_sales"), "id"))


def _viewer_filter(receipts: DataFrame, staff: DataFrame, viewer_id: int) -> DataFrame:
    # At most one staff row has this id, so the broadcast side is a single row.
    viewer = staff.filter(F.col("id") == F.lit(viewer_id)).select(
        F.col("id").alias("viewer_id"), F.col("role").alias("viewer_role")).limit(1)
    cond = (F.col("viewer_role") == "admin") | (F.col("cashier_id") == F.col("viewer_id"))
    return receipts.join(F.broadcast(viewer), cond, "left_semi")


def sales_history_page(receipts: DataFrame, staff: DataFrame, viewer_id: int, as_of,
                       limit: int | None = 50, offset: int | None = 0, after: tuple | None = None) -> DataFrame:
    """One page of receipt history, newest first: admins see all, others their own.

    ``offset`` skips rows as the page does; for deep pages pass ``after`` = (created_at, id) of
    the last row of the previous page instead (keyset paging), which filters at the scan rather
    than ordering all skipped rows.
    """
    n = clamp(limit, 50, 1, 100)
    skip = max(0, int(offset or 0))
    r = receipts.filter(F.col("created_at") <= ts(as_of)).select(
        "id", "receipt_number", "cashier_id", "total_amount", "status", "created_at")
    if after is not None:
        last_at, last_id = ts(after[0]), F.lit(int(after[1]))
        r = r.filter((F.col("created_at") < last_at) | ((F.col("created_at") == last_at) & (F.col("id") < last_id)))
    seen = _viewer_filter(r, staff, viewer_id)
    order = [F.desc("created_at"), F.desc("id")]
    page = top_distinct(seen, "id", order, skip + n).orderBy(*order).offset(skip)
    cashier = staff.select(F.col("id").alias("cashier_id"), F.col("username").alias("cashier_username"),
                           F.col("full_name").alias("cashier_name"))
    return (page.join(cashier, "cashier_id", "left")
            .select("id", "receipt_number", "cashier_id", "cashier_username", "cashier_name",
                    "total_amount", "status", "created_at").orderBy(*order))


def sales_for_viewer(staff: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Receipts visible to every staff member: admins see all, others their own.

    Computed from per-cashier totals and one grand total, never by pairing viewers with
    receipts.
    """
    r = receipts.filter(F.col("created_at") <= ts(as_of)).select(
        "id", "cashier_id", "total_amount").distinct()
    per_cashier = r.groupBy("cashier_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amt"))
    total = per_cashier.agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    own = per_cashier.filter(F.col("cashier_id").isNotNull()).select(
        F.col("cashier_id").alias("viewer_id"), F.col("n").alias("own_n"), F.col("amt").alias("own_amt"))
    v = staff.select(F.col("id").alias("viewer_id"), "role").join(own, "viewer_id", "left")
    is_admin = F.col("role") == "admin"
    return v.select(
        "viewer_id", "role",
        F.when(is_admin, F.coalesce(total.select("n").scalar(), F.lit(0)))
         .otherwise(F.coalesce("own_n", F.lit(0))).cast("bigint").alias("visible_receipts"),
        zero_if_null(F.when(is_admin, total.select("amt").scalar()).otherwise(F.col("own_amt"))
                     .cast(DEC)).alias("visible_amount"))


def cashier_daily_sales(receipts: DataFrame, as_of) -> DataFrame:
    """Completed sales per (cashier, UTC day); null cashier is its own group."""
    r = (completed_between(receipts, None, ts(as_of))
         .select("id", "cashier_id", "created_at", "total_amount").distinct())
    g = r.groupBy("cashier_id", utc_date("created_at").alias("sale_date")).agg(
        F.count("*").alias("transactions"), F.sum("total_amount").cast(DEC).alias("sales"))
    return g.withColumn("average_sale",
                        F.round(F.col("sales") / F.col("transactions"), 2).cast(DEC))


def payment_mix(receipts: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Per UTC day: completed receipts, their total, and completed payments per method.

    Payments are summed per receipt first (one row per receipt), then per day, so a receipt
    with two payments never doubles the receipt total.
    """
    r = (completed_between(receipts, None, ts(as_of))
         .select("id", "created_at", "total_amount").distinct())
    p = payments.filter((F.col("status") == "completed") &
                        F.col("payment_method").isin("cash", "mpesa", "card")).select(
        F.col("sale_id").alias("id"), F.col("id").alias("payment_id"), "payment_method", "amount")
    joined = r.join(p, "id", "left").distinct()

    def method(name):
        return F.sum(F.when(F.col("payment_method") == name, F.col("amount")))

    per_receipt = joined.groupBy("id").agg(
        F.first("created_at").alias("created_at"), F.first("total_amount").alias("total_amount"),
        method("cash").alias("cash"), method("mpesa").alias("mpesa"), method("card").alias("card"))
    return (per_receipt.groupBy(utc_date("created_at").alias("sale_date"))
            .agg(F.count("*").alias("transactions"),
                 F.sum("total_amount").cast(DEC).alias("total_sales"),
                 zero_if_null(F.sum("cash").cast(DEC)).alias("cash"),
                 zero_if_null(F.sum("mpesa").cast(DEC)).alias("mpesa"),
                 zero_if_null(F.sum("card").cast(DEC)).alias("card"))
            .orderBy("sale_date"))


def period_totals(receipts: DataFrame, as_of) -> DataFrame:
    """Completed sales today, this ISO week, this month and all time, in one pass."""
    t = instant(as_of)
    today = t.date()
    starts = {
        "today": day_start(today),
        "week": day_start(today - dt.timedelta(days=today.weekday())),
        "month": day_start(today.replace(day=1)),
    }
    r = (completed_between(receipts, None, F.lit(t))
         .select("id", "created_at", "total_amount").distinct())
    aggs = []
    for name, start in starts.items():
        inside = F.col("created_at") >= F.lit(start)
        aggs += [zero_if_null(F.sum(F.when(inside, F.col("total_amount")))).alias(f"{name}_sales"),
                 F.count_if(inside).alias(f"{name}_count")]
    aggs += [zero_if_null(F.sum("total_amount")).alias("all_sales"), F.count("*").alias("all_count")]
    return r.agg(*aggs)


def product_margin(lines: DataFrame, receipts: DataFrame, products: DataFrame, since, as_of) -> DataFrame:
    """Per product sold in [since, as_of]: units, revenue, cost at current buying price, margin.

    Units and revenue are summed per product before the product join, so the join sees one row
    per product.
    """
    r = completed_between(receipts, ts(since), ts(as_of)).select("id").distinct()
    ln = lines_of_receipts(lines.select("id", "sale_id", "product_id", "quantity", "total_price"), r, [])
    per = (ln.filter(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum("quantity").alias("units"), F.sum("total_price").cast(DEC).alias("revenue")))
    p = products.select(F.col("id").alias("product_id"), "name", "buying_price")
    out = per.join(p, "product_id")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("buying_price")).cast("decimal(38,2)")
    return out.select("product_id", "name", F.col("units").cast("bigint").alias("units"), "revenue",
                      cost.alias("cost"),
                      (F.col("revenue") - cost).cast("decimal(38,2)").alias("margin"))


def category_sales(lines: DataFrame, receipts: DataFrame, products: DataFrame, since, as_of) -> DataFrame:
    """Units, revenue and receipts per (UTC day, normalised current category).

    Category is the product's current category trimmed and lower-cased; unknown products and
    blank categories fall into the null category.
    """
    r = (completed_between(receipts, ts(since), ts(as_of)).select("id", "created_at")
         .distinct())
    ln = lines_of_receipts(lines.select("id", "sale_id", "product_id", "quantity", "total_price"), r,
                           ["created_at"])
    cat = F.lower(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    p = products.select(F.col("id").alias("product_id"), F.when(cat != "", cat).alias("category"))
    j = ln.join(p, "product_id", "left")
    return (j.groupBy(utc_date("created_at").alias("sale_date"), "category")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("total_price").cast(DEC).alias("revenue"),
                 F.count_distinct("sale_id").alias("receipts")))


def sale_detail(receipts: DataFrame, staff: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Receipt documents: header, cashier, lines and payments nested as arrays ordered by id.

    Lines and payments are projected to the nested struct, de-duplicated (replayed copies are
    identical) and grouped per receipt, then joined to the header; a receipt with no lines or
    payments gets empty arrays. Sorting the structs orders them by id.
    """
    item = F.struct("id", "product_id", "barcode", "product_name", "quantity", "unit_price",
                    "discount", "total_price")
    items = (lines.select("sale_id", item.alias("i")).repartition("sale_id").distinct()
             .groupBy(F.col("sale_id").alias("id"))
             .agg(F.array_sort(F.collect_list("i")).alias("items")))
    pay = F.struct("id", "payment_method", "amount", "status", "created_at", "completed_at")
    pays = (payments.select("sale_id", pay.alias("p")).repartition("sale_id").distinct()
            .groupBy(F.col("sale_id").alias("id"))
            .agg(F.array_sort(F.collect_list("p")).alias("payments")))
    cashier = staff.select(F.col("id").alias("cashier_id"), F.col("username").alias("cashier_username"),
                           F.col("full_name").alias("cashier_name"))
    head = receipts.repartition("id").distinct()
    empty_items = F.array().cast(items.schema["items"].dataType)
    empty_pays = F.array().cast(pays.schema["payments"].dataType)
    return (head.join(cashier, "cashier_id", "left").join(items, "id", "left").join(pays, "id", "left")
            .select("id", "receipt_number", "cashier_id", "cashier_username", "cashier_name", "subtotal",
                    "discount", "tax", "total_amount", "status", "created_at", "completed_at",
                    F.coalesce("items", empty_items).alias("items"),
                    F.coalesce("payments", empty_pays).alias("payments")))


def sales_search(receipts: DataFrame, staff: DataFrame, q: str, as_of) -> DataFrame:
    """Receipts whose number or cashier username/full name contains q (literal, any case)."""
    text = (q or "").strip()
    cashier = staff.select(F.col("id").alias("cashier_id"), F.col("username").alias("cashier_username"),
                           F.col("full_name").alias("cashier_name"))
    r = receipts.filter(F.col("created_at") <= ts(as_of)).select(
        "id", "receipt_number", "cashier_id", "total_amount", "status", "created_at")
    j = r.join(cashier, "cashier_id", "left")
    needle = F.lit(text.lower())

    def has(c):
        return F.coalesce(F.instr(F.lower(F.col(c)), needle) > 0, F.lit(False))

    hit = has("receipt_number") | has("cashier_username") | has("cashier_name")
    if not text:
        hit = F.lit(False)
    return (j.filter(hit).distinct()
            .select("id", "receipt_number", "cashier_id", "cashier_username", "cashier_name",
                    "total_amount", "status", "created_at")
            .orderBy(F.desc("created_at"), F.desc("id")))


def shift_reconciliation(shifts: DataFrame, payments: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Per shift opened by as_of: opening cash plus cash taken in [opened_at, end) vs closing cash.

    Cash taken in a shift is C(end) - C(opened_at), with C(t) the cashier's completed cash
    payments before t. C is read off one running sum per cashier over a timeline merging
    payments and shift boundaries (boundaries sort before payments at the same instant), so
    overlapping shifts cost nothing extra and no shift is paired with payments.
    """
    t = ts(as_of)
    s = shifts.filter(F.col("opened_at") <= t).select(
        F.col("id").alias("shift_id"), "cashier_id", "opened_at",
        F.coalesce("closed_at", t).alias("shift_end"), "opening_cash", "closing_cash")
    r = receipts.select(F.col("id").alias("sale_id"), "cashier_id").distinct()
    cash = (payments.filter((F.col("payment_method") == "cash") & (F.col("status") == "completed"))
            .select("id", "sale_id", "amount", "created_at").distinct()
            .join(r, "sale_id").filter(F.col("cashier_id").isNotNull()))
    marks = s.select("cashier_id", F.col("opened_at").alias("t"), F.lit(0).alias("kind"),
                     "shift_id", F.lit("open").alias("edge"), F.lit(None).cast("decimal(12,2)").alias("amount"))
    marks = marks.unionByName(s.select("cashier_id", F.col("shift_end").alias("t"), F.lit(0).alias("kind"),
                                       "shift_id", F.lit("end").alias("edge"),
                                       F.lit(None).cast("decimal(12,2)").alias("amount")))
    pays = cash.select("cashier_id", F.col("created_at").alias("t"), F.lit(1).alias("kind"),
                       F.lit(None).cast("bigint").alias("shift_id"), F.lit(None).cast("string").alias("edge"),
                       "amount")
    line = running(marks.unionByName(pays), ["cashier_id"], ["t", "kind"], "amount", "cum", hour_bucket("t"))
    at = line.filter(F.col("kind") == 0).groupBy("shift_id").agg(
        F.sum(F.when(F.col("edge") == "open", F.coalesce("cum", F.lit(0)))).alias("c_open"),
        F.sum(F.when(F.col("edge") == "end", F.coalesce("cum", F.lit(0)))).alias("c_end"))
    j = s.join(at, "shift_id", "left")
    taken = F.coalesce(F.col("c_end") - F.col("c_open"), F.lit(0)).cast(DEC)
    taken = F.when(F.col("shift_end") > F.col("opened_at"), taken).otherwise(F.lit(0).cast(DEC))
    expected = (F.col("opening_cash") + taken).cast(DEC)
    return j.select("shift_id", "cashier_id", "opened_at", "shift_end", "opening_cash",
                    taken.alias("cash_taken"), expected.alias("expected_cash"), "closing_cash",
                    (F.col("closing_cash") - expected).cast(DEC).alias("difference"))


def sales_by_hour(receipts: DataFrame, since, as_of) -> DataFrame:
    """Completed sales per ISO weekday (1 = Monday) and UTC hour over [since, as_of], with the
    number of distinct days each slot covers, for planning till staffing."""
    r = (completed_between(receipts, ts(since), ts(as_of))
         .select("id", "created_at", "total_amount").distinct())
    slot = r.select(((F.dayofweek("created_at") + 5) % 7 + 1).alias("weekday"),
                    F.hour("created_at").alias("hour"), utc_date("created_at").alias("day"), "total_amount")
    return (slot.groupBy("weekday", "hour")
            .agg(F.count("*").alias("transactions"), F.sum("total_amount").cast(DEC).alias("sales"),
                 F.count_distinct("day").alias("days"))
            .withColumn("average_sale", F.round(F.col("sales") / F.col("transactions"), 2).cast(DEC))
            .orderBy("weekday", "hour"))


def cashier_voids(receipts: DataFrame, staff: DataFrame, since, as_of) -> DataFrame:
    """Per cashier over [since, as_of]: completed, cancelled and refunded receipts and amounts,
    and the share of rung-up value that was cancelled or refunded (a loss-prevention signal)."""
    r = (receipts.filter((F.col("created_at") >= ts(since)) & (F.col("created_at") <= ts(as_of)))
         .select("id", "cashier_id", "status", "total_amount").distinct())

    def of(status):
        return F.col("status") == status

    g = r.groupBy("cashier_id").agg(
        F.count_if(of("completed")).alias("completed"),
        F.count_if(of("cancelled")).alias("cancelled"),
        F.count_if(of("refunded")).alias("refunded"),
        zero_if_null(F.sum(F.when(of("completed"), F.col("total_amount")))).alias("completed_amount"),
        zero_if_null(F.sum(F.when(of("cancelled") | of("refunded"), F.col("total_amount")))).alias("voided_amount"))
    rung = F.col("completed_amount") + F.col("voided_amount")
    names = staff.select(F.col("id").alias("cashier_id"), "username")
    return g.join(names, "cashier_id", "left").select(
        "cashier_id", "username", "completed", "cancelled", "refunded", "completed_amount", "voided_amount",
        F.when(rung > 0, F.round(F.col("voided_amount") / rung, 4).cast("double")).alias("voided_share"))
