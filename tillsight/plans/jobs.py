"""Batch jobs: read the shop tables of a folder, apply a batch of requests or a housekeeping
rule, write the resulting tables below an output folder, and return a summary.

Jobs that change the shop's records (carts, stock changes, catalogue requests, corrected balances)
share one output folder: each starts from the products and records that earlier ones left there,
answers only requests without an answer, and writes a new version of the products. What it wrote
counts once the whole run is finished (see :func:`tillsight.sources.sinks.write_changes`), so a
stopped run can simply be started again. Run one of these jobs at a time per folder. The other jobs
write a new run of their tables, of which readers take the latest. No job deletes anything.
Intermediate results go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.params import instant, ts
from tillsight.functions.text import camel, html_escape, kes
from tillsight.operators import carts as C
from tillsight.operators import ledger, products as P, request_replay as R, sale_lines, sales_reports as sr, stock as S
from tillsight.operators.deletion import delete_rows, inactive
from tillsight.operators.quality import broken_rules
from tillsight.plans.defaults import AS_OF, SINCE
from tillsight.session import run_dir, settled
from tillsight.sources import load
from tillsight.sources.schemas import SCHEMAS, SHOP_TABLES, TIME_COLUMNS
from tillsight.sources.sinks import (RUN, new_run_id, read_changes, read_latest, table_dir, with_day, write_changes,
                                     write_run)
from tillsight.sources.tables import table_path


def _key(value) -> str:
    """A folder-safe key for an instant or batch name."""
    if not isinstance(value, str) or re.match(r"^\d{4}-\d{2}-\d{2}", value):
        return instant(value).strftime("%Y%m%dT%H%M%SZ")
    return re.sub(r"[^A-Za-z0-9_.-]", "_", value)


# ---------------------------------------------------------------- ingest

def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the file's columns or types differ from the declared schema."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    if found != declared:
        diff = sorted(set(found.items()) ^ set(declared.items()), key=str)
        raise ValueError(f"{name}: schema differs from the declared one: {diff}")


def counted_rows(raw: DataFrame, time: str | None) -> DataFrame:
    """Distinct whole rows with the number of copies of each in ``_copies``.

    Rows are dealt out once, by their ``time``: so copies meet, and the rows of a day are in few tasks,
    ready to be written by day. A day with many rows is still shared by several tasks.
    """
    dealt = raw.repartitionByRange(time, "id") if time else raw
    copies = Window.partitionBy(*raw.columns).orderBy("id")
    # The last copy stands for all.
    return (dealt.select("*", F.row_number().over(copies).alias("_copies"), F.lead(F.lit(1)).over(copies).alias("_next"))
            .filter(F.col("_next").isNull()).drop("_next"))


def ingest_pos_tables(spark: SparkSession, root: str, out_dir: str, parallel_tables: int = 4) -> DataFrame:
    """Load the nine shop extracts, drop whole-row repeats, quarantine rule breakers, write
    clean tables partitioned by the UTC date of their main time column."""
    run_id = new_run_id()

    def ingest_one(name: str) -> tuple:
        path = table_path(root, name)
        check_schema(spark, path, name)
        raw = load(spark, root, name)
        time = TIME_COLUMNS[name]
        # One pass: distinct whole rows with the number of copies of each, and the rules they break.
        rows = (counted_rows(raw, time)
                .withColumn("_rules", broken_rules(raw, name)).checkpoint(eager=True))
        summary = rows.agg(F.sum("_copies").alias("n"), F.count("*").alias("d"),
                           F.count_if(F.size("_rules") > 0).alias("q")).first()
        clean, part = with_day(rows.filter(F.size("_rules") == 0).drop("_rules", "_copies"), time)
        write_run(clean, table_dir(out_dir, name), run_id, part, together=True)
        bad = rows.filter(F.size("_rules") > 0).drop("_copies").withColumnRenamed("_rules", "broken_rules")
        bad, part_q = with_day(bad, time)
        write_run(bad, table_dir(out_dir, f"quarantine/{name}"), run_id, part_q, together=True)
        n, d, q = int(summary["n"] or 0), int(summary["d"]), int(summary["q"])
        return (name, n, n - d, q, d - q)

    # The tables are independent: their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        parts = list(pool.map(ingest_one, SHOP_TABLES))
    schema = "table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, rows_written bigint"
    # Nine summary rows, one per table, gathered from the per-table aggregates above.
    return spark.createDataFrame(parts, schema)


# ---------------------------------------------------------------- the shop's changing records

def current_products(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The catalogue as the last finished job left it, or the folder's own before the first."""
    versions = read_changes(spark, out_dir, "products")
    if versions is None:
        return load(spark, root, "products")
    return versions.filter(F.col(RUN) == versions.agg(F.max(RUN)).first()[0]).select(*SCHEMAS["products"].names)


def all_records(spark: SparkSession, root: str, out_dir: str, name: str) -> DataFrame:
    """A growing table of the shop with the rows that finished jobs have added."""
    stored, added = load(spark, root, name), read_changes(spark, out_dir, name)
    if added is None:
        return stored
    return stored.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]))


def open_requests(spark: SparkSession, root: str, out_dir: str, name: str, results: str, key: str) -> DataFrame:
    """Requests of a log that no finished job has answered."""
    log, answered = load(spark, root, name), read_changes(spark, out_dir, results)
    return log if answered is None else log.join(answered.select(key), key, "left_anti")


def _answers(spark: SparkSession, out_dir: str, name: str, batch: str) -> DataFrame:
    return read_changes(spark, out_dir, name).filter(F.col("batch") == _key(batch)).drop("batch", RUN)


def post_cart_batch(spark: SparkSession, root: str, out_dir: str, batch: str = "carts") -> DataFrame:
    """Post the open carts: allocate current stock first come first served and write every record.

    A cart gets one answer, so it is never posted twice. Returns the answers of the batch, those
    of its earlier runs included.
    """
    old = {name: all_records(spark, root, out_dir, name)
           for name in ("receipts", "receipt_lines", "payments", "stock_movements", "audit_logs")}
    post = C.post_sales(open_requests(spark, root, out_dir, "carts", "cart_results", "cart_id"),
                        current_products(spark, root, out_dir), old["receipts"], old["receipt_lines"],
                        old["payments"], old["stock_movements"], old["audit_logs"])
    write_changes(spark, out_dir, _key(batch), {
        "receipts": post.receipts.withColumnRenamed("receipt_id", "id"), "receipt_lines": post.receipt_lines,
        "payments": post.payments, "stock_movements": post.stock_movements, "audit_logs": post.audit_logs,
        "rejected_carts": post.rejected_carts, "dropped_lines": post.dropped_lines, "cart_results": post.carts,
        "products": post.products})
    return _answers(spark, out_dir, "cart_results", batch)


def posted_receipts(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Post the open carts and return the receipts that jobs have added, with their carts."""
    post_cart_batch(spark, root, out_dir)
    return read_changes(spark, out_dir, "receipts").select(
        "cart_id", F.col("id").alias("receipt_id"), "receipt_number", "cashier_id", "subtotal", "discount", "tax",
        "total_amount", "status", "created_at", "completed_at")


def resolved_stock_changes(spark: SparkSession, root: str, out_dir: str, batch: str = "stock_changes") -> DataFrame:
    """Apply the open stock changes, write every record, and return the batch's changes with outcomes."""
    products = current_products(spark, root, out_dir)
    changes = open_requests(spark, root, out_dir, "stock_changes", "change_results", "change_id")
    resolved = settled(S.resolve_stock_changes(changes, products))
    records = S.stock_change_records(resolved, products, all_records(spark, root, out_dir, "stock_movements"),
                                     all_records(spark, root, out_dir, "audit_logs"))
    write_changes(spark, out_dir, _key(batch), records | {"change_results": resolved})
    return _answers(spark, out_dir, "change_results", batch)


def apply_stock_changes(spark: SparkSession, root: str, out_dir: str, batch: str = "stock_changes") -> DataFrame:
    """Apply the open stock changes and return each product's stock before and after the batch."""
    return S.stock_summary(resolved_stock_changes(spark, root, out_dir, batch))


def request_summary(res: P.RequestResult) -> DataFrame:
    """What each catalogue request is answered: applied or rejected."""
    return res.requests.select(
        "request_id", "op", F.when(F.col("ok"), "applied").otherwise("rejected").alias("status"),
        F.when(F.col("op") != "create", F.col("product_id")).alias("product_id"))


def change_catalogue(spark: SparkSession, root: str, out_dir: str, batch: str = "product_requests",
                     ops: tuple[str, ...] = ("create", "update", "deactivate")) -> P.RequestResult:
    """Apply the open catalogue requests of the given kinds in time order and write every record."""
    requests = open_requests(spark, root, out_dir, "product_requests", "request_results", "request_id")
    res = P.apply_requests(requests, current_products(spark, root, out_dir), ops,
                           all_records(spark, root, out_dir, "stock_movements"),
                           all_records(spark, root, out_dir, "audit_logs"), named_products(spark, root))
    summary = request_summary(res)
    rejected = res.requests.filter(~F.col("ok")).select("request_id", "op", "product_id", "reason", "requested_at")
    write_changes(spark, out_dir, _key(batch), {
        "stock_movements": res.movements, "audit_logs": res.audit, "rejected_requests": rejected,
        "request_results": summary, "products": res.products})
    return res


def apply_product_requests(spark: SparkSession, root: str, out_dir: str, batch: str = "product_requests") -> DataFrame:
    """Apply the open catalogue requests and return the answers of the batch."""
    change_catalogue(spark, root, out_dir, batch)
    return _answers(spark, out_dir, "request_results", batch)


def named_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product id (product_id) that a request of any log names, known or not."""
    lines = C.clean_cart_lines(load(spark, root, "carts"))
    return reduce(DataFrame.unionByName, [df.select("product_id").distinct() for df in (
        load(spark, root, "product_requests"), load(spark, root, "stock_changes"), lines)])


def replay_request_logs(spark: SparkSession, root: str, out_dir: str, batch: str = "requests", until=None) -> DataFrame:
    """Apply the open requests of all three logs in one order, and write every record.

    With ``until`` only requests up to that time; consecutive runs then give the same result as one.
    Returns one answer per request of the batch.
    """
    def due(name: str, results: str, key: str, time: str) -> DataFrame:
        rows = open_requests(spark, root, out_dir, name, results, key)
        return rows if until is None else rows.filter(F.col(time) <= ts(until))

    old = {name: all_records(spark, root, out_dir, name)
           for name in ("receipts", "receipt_lines", "payments", "stock_movements", "audit_logs")}
    carts = due("carts", "cart_results", "cart_id", "submitted_at")
    done = R.replay_requests(
        due("product_requests", "request_results", "request_id", "requested_at"), due("stock_changes", "change_results", "change_id", "created_at"),
        carts, current_products(spark, root, out_dir), old, named_products(spark, root))
    answers = settled(R.replay_answers(done))
    new = done.tables | {"receipts": done.tables["receipts"].withColumnRenamed("receipt_id", "id")}
    write_changes(spark, out_dir, _key(batch), new | {
        "products": done.products, "request_results": request_summary(done.requests), "change_results": done.changes,
        "cart_results": done.carts, "replay_results": answers.drop("reason"), "refused_requests": answers.filter("not applied").drop("total")})
    return _answers(spark, out_dir, "replay_results", batch)


# ---------------------------------------------------------------- dashboard

def dashboard_reports(spark: SparkSession, root: str, as_of) -> dict[str, DataFrame]:
    """Every admin dashboard figure at ``as_of`` with the page's default parameters."""
    products, receipts = load(spark, root, "products"), load(spark, root, "receipts")
    sessions, staff = load(spark, root, "staff_sessions"), load(spark, root, "staff")
    return {
        "summary": sr.admin_summary(products, receipts, sessions, staff, as_of),
        "active_users": sr.active_users(sessions, staff, as_of),
        "sales_summary": sr.sales_summary(receipts, as_of, 7),
        "top_products": sr.top_products(load(spark, root, "receipt_lines"), receipts, as_of, 10),
        "low_stock": sr.low_stock(products),
        "cashier_performance": sr.cashier_performance(staff, receipts, sessions, as_of),
        "recent_sales": sr.recent_sales(receipts, staff, load(spark, root, "payments"), as_of, 20),
    }


def api_shape(df: DataFrame) -> DataFrame:
    """A report as the dashboard's JSON responses shape it: camelCase field names, money as
    numbers with two decimals."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "decimal":
            c = F.round(c.cast("double"), 2)
        cols.append(c.alias(camel(f.name)))
    return df.select(*cols)


def publish_dashboard(spark: SparkSession, root: str, out_dir: str, as_of=AS_OF, api_json: bool = False) -> DataFrame:
    """Write each dashboard report to its own table, tagged with as_of (a rerun replaces it).

    With ``api_json`` each report is also written as JSON lines shaped like the dashboard's
    responses, under ``api/<report>/as_of=<instant>/run=<id>`` (the latest run is current).
    """
    key, run_id = _key(as_of), new_run_id()

    def publish(item):
        name, df = item
        write_run(df, table_dir(out_dir, name), run_id, fixed={"as_of": key})
        if api_json:
            api_shape(df).write.mode("errorifexists").json(
                table_dir(out_dir, f"api/{name}/as_of={key}/{RUN}={run_id}"))
        written = read_latest(spark, table_dir(out_dir, name), ["as_of"]).filter(F.col("as_of") == key)
        return written.agg(F.count("*").alias("rows_written")).select(F.lit(name).alias("report"), "rows_written")

    # Reports are independent small jobs; they are submitted together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(publish, dashboard_reports(spark, root, as_of).items()))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- sessions

def purge_expired_sessions(spark: SparkSession, root: str, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Rewrite the session table without sessions that expired before as_of (as a new run)."""
    s = load(spark, root, "staff_sessions").distinct().checkpoint(eager=True)
    gone = F.col("expires_at") < ts(as_of)
    # The new version of the whole table is a new run; readers take the latest run.
    write_run(s.filter(~gone), table_dir(out_dir, "staff_sessions"), new_run_id())
    return s.agg(F.count_distinct(F.when(gone, F.col("id"))).alias("removed"),
                 F.count_distinct(F.when(~gone, F.col("id"))).alias("kept"))


# ---------------------------------------------------------------- deletion

def delete_inactive(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Delete inactive staff and products, and write what is left of their tables and of all that refer to them.

    Returns the rows that went with them and the references that were set to null.
    """
    tables = {name: load(spark, root, name) for name in (
        "staff", "products", "staff_sessions", "cashier_shifts", "stock_movements", "receipts", "receipt_lines", "audit_logs")}
    done, run_id = delete_rows(tables, inactive(tables)), new_run_id()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: write_run(item[1], table_dir(out_dir, item[0]), run_id), done.tables.items()))
    return done.effects


# ---------------------------------------------------------------- sale lines

def build_sales_facts(spark: SparkSession, root: str, out_dir: str, batch: str = "sales") -> DataFrame:
    """Add the lines of receipts that the fact table doesn't have yet, and return the whole table.

    The table is partitioned by sale_date; a load reads only the dates that its receipts have.
    """
    receipts = load(spark, root, "receipts")
    facts = read_changes(spark, out_dir, "sales_facts")
    if facts is not None:
        dates = receipts.select(F.to_date("created_at").alias("sale_date")).distinct()
        receipts = receipts.join(facts.join(dates, "sale_date", "left_semi").select(F.col("sale_id").alias("id")), "id", "left_anti")
    new = sale_lines.sales_facts(receipts, load(spark, root, "receipt_lines"))
    write_changes(spark, out_dir, _key(batch), {"sales_facts": new}, ["sale_date"])
    return read_changes(spark, out_dir, "sales_facts").select(new.columns)


def relink_sale_lines(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write all receipt lines once, with the products found for those that lost theirs; return what was found."""
    lines = load(spark, root, "receipt_lines")
    found = settled(sale_lines.relink_sale_lines(lines, load(spark, root, "products")))
    mended = found.filter(F.col("product_id").isNotNull()).select(F.col("line_id").alias("id"), F.col("product_id").alias("_found"))
    whole = lines.distinct().join(mended, "id", "left").withColumn("product_id", F.coalesce("_found", "product_id")).select(lines.columns)
    write_run(whole, table_dir(out_dir, "receipt_lines"), new_run_id())
    return found


# ---------------------------------------------------------------- export

def sales_report(receipts: DataFrame, staff: DataFrame, since, as_of) -> DataFrame:
    """Receipts of [since, as_of] as text: UTC time, escaped cashier name, 'KES 1,234.50'."""
    r = receipts.filter((F.col("created_at") >= ts(since)) & (F.col("created_at") <= ts(as_of))) \
        .distinct()
    names = staff.select(F.col("id").alias("cashier_id"), "full_name")
    return (r.join(names, "cashier_id", "left")
            .select("id", "created_at", "receipt_number",
                    F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("sale_time"),
                    F.coalesce(html_escape(F.col("full_name")), F.lit("")).alias("cashier"),
                    kes(F.col("total_amount")).alias("amount"), "status")
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("receipt_number", "sale_time", "cashier", "amount", "status"))


def export_sales_report(spark: SparkSession, root: str, out_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Write the period's sales report as CSV with a header.

    Each export of a period is a new ``run=<id>`` folder under the period's folder; the latest
    run (ids sort by time) is the current export, so a new export replaces the earlier one.
    """
    report = sales_report(load(spark, root, "receipts"), load(spark, root, "staff"), since, as_of)
    path = table_dir(out_dir, f"export/sales_{_key(since)}_{_key(as_of)}/{RUN}={new_run_id()}")
    report.write.mode("errorifexists").option("header", True).csv(path)
    return report


# ---------------------------------------------------------------- ledger

def rebuild_stock_balances(spark: SparkSession, root: str, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Recompute stock on hand from the ledger; write corrected quantities and a review list.

    Products whose quantity changes are updated at ``as_of``.
    """
    products = current_products(spark, root, out_dir)
    diff = settled(ledger.stock_discrepancies(all_records(spark, root, out_dir, "stock_movements"), products))
    right = F.when(F.col("ledger_quantity") >= 0, F.col("ledger_quantity").cast("int")).otherwise(F.col("quantity"))
    fixed = (products.join(diff.select(F.col("product_id").alias("id"), "ledger_quantity"), "id").withColumn("_right", right)
             .withColumn("updated_at", F.when(F.col("_right") != F.col("quantity"), ts(as_of)).otherwise(F.col("updated_at")))
             .withColumn("quantity", F.col("_right")).drop("ledger_quantity", "_right"))
    write_changes(spark, out_dir, "balances", {
        "products": fixed, "negative_stock_review": diff.filter(F.col("ledger_quantity") < 0)})
    return diff


# ---------------------------------------------------------------- (spark, folder) forms

def _out(spark: SparkSession, label: str) -> str:
    return run_dir(spark, label)


def ingest_pos_tables_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into a fresh folder under the shared folder."""
    return ingest_pos_tables(spark, root, _out(spark, "ingest"))


def post_cart_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Post the cart batch into a fresh folder under the shared folder."""
    return post_cart_batch(spark, root, _out(spark, "carts"))


def apply_stock_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stock changes into a fresh folder under the shared folder."""
    return apply_stock_changes(spark, root, _out(spark, "stock"))


def apply_product_requests_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the catalogue requests into a fresh folder under the shared folder."""
    return apply_product_requests(spark, root, _out(spark, "catalogue"))


def replay_request_logs_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay all request logs into a fresh folder under the shared folder."""
    return replay_request_logs(spark, root, _out(spark, "requests"))


def publish_dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dashboard at the default instant into a fresh folder."""
    return publish_dashboard(spark, root, _out(spark, "dashboard"))


def purge_expired_sessions_run(spark: SparkSession, root: str) -> DataFrame:
    """Purge sessions expired at the default instant into a fresh folder."""
    return purge_expired_sessions(spark, root, _out(spark, "sessions"))


def build_sales_facts_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales fact table in a fresh folder."""
    return build_sales_facts(spark, root, _out(spark, "facts"))


def relink_sale_lines_run(spark: SparkSession, root: str) -> DataFrame:
    """Find the products of sale lines that lost them, and write all lines into a fresh folder."""
    return relink_sale_lines(spark, root, _out(spark, "lines"))


def delete_inactive_run(spark: SparkSession, root: str) -> DataFrame:
    """Delete inactive staff and products into a fresh folder."""
    return delete_inactive(spark, root, _out(spark, "deletion"))


def export_sales_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Export the default period's sales report into a fresh folder."""
    return export_sales_report(spark, root, _out(spark, "export"))


def rebuild_stock_balances_run(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild stock balances into a fresh folder."""
    return rebuild_stock_balances(spark, root, _out(spark, "balances"))
