"""Batch jobs: outputs, reruns that replace instead of adding, and counts against DuckDB."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from tillsight.plans import jobs
from tillsight.sources.schemas import SCHEMAS, SHOP_TABLES
from tillsight.sources.sinks import new_run_id, read_changes, read_latest, write_run


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ingest_counts_and_rerun(spark, small, scratch):
    first = {r.table_name: r for r in jobs.ingest_pos_tables(spark, small, scratch).collect()}
    con = duck(small)
    for name in SHOP_TABLES:
        n = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        d = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        row = first[name]
        assert (row.rows_read, row.rows_repeated) == (n, n - d)
        assert row.rows_written + row.rows_quarantined == d
        assert read_latest(spark, os.path.join(scratch, name)).count() == row.rows_written
    jobs.ingest_pos_tables(spark, small, scratch)
    for name in SHOP_TABLES:
        assert read_latest(spark, os.path.join(scratch, name)).count() == first[name].rows_written
    for name, row in first.items():
        if row.rows_quarantined:
            q = read_latest(spark, os.path.join(scratch, "quarantine", name))
            assert "broken_rules" in q.columns and q.count() == row.rows_quarantined


def test_rows_of_a_day_stay_together_while_copies_are_counted(spark):
    # 3,000 rows over 30 days, every tenth of them twice; one row has neither id nor time and comes three times.
    plain = spark.sql("select id, timestamp_seconds(id * 864) created_at, if(id % 7 = 0, null, 'a') name from range(3000)")
    empty = spark.sql("select cast(null as long) id, cast(null as timestamp) created_at, cast(null as string) name from range(3)")
    raw = plain.unionByName(plain.filter("id % 10 = 0")).unionByName(empty).repartition(5)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = jobs.counted_rows(raw, "created_at").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    assert {r.id: r["_copies"] for r in got} == {i: 2 if i % 10 == 0 else 1 for i in range(3000)} | {None: 3}
    assert len(got) == 3001
    tasks = len({r.task for r in got})
    # Each task has a stretch of days, so only days at its borders are in two.
    assert tasks > 1 and len({(r.created_at and r.created_at.date(), r.task) for r in got}) <= 31 + tasks - 1
    assert [tuple(r) for r in jobs.counted_rows(raw.select("id").filter("id < 2"), None).orderBy("id").collect()] == [(0, 2), (1, 1)]


def rows(spark, out_dir, name):
    return read_changes(spark, out_dir, name).collect()


def split_carts(spark, small, parent):
    """The tables again in two folders, each with half of the carts by time of submission."""
    folders = []
    carts = spark.read.parquet(os.path.join(small, "carts.parquet")).orderBy("submitted_at", "cart_id").collect()
    for i, part in enumerate((carts[:len(carts) // 2], carts[len(carts) // 2:])):
        folder = os.path.join(parent, f"half{i}")
        os.makedirs(folder)
        for name in ("products", "receipts", "receipt_lines", "payments", "stock_movements", "audit_logs"):
            os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        spark.createDataFrame(part, SCHEMAS["carts"]).write.parquet(os.path.join(folder, "carts.parquet"))
        folders.append(folder)
    return folders


def test_carts_in_two_batches_equal_one(spark, small, scratch):
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    whole = {r.cart_id: (r.status, r.failed_line, r.total, r.change)
             for r in jobs.post_cart_batch(spark, small, one).collect()}
    halves = {}
    for i, folder in enumerate(split_carts(spark, small, scratch)):
        halves |= {r.cart_id: (r.status, r.failed_line, r.total, r.change)
                   for r in jobs.post_cart_batch(spark, folder, two, batch=f"b{i}").collect()}
    assert halves == whole
    left = [{r.id: r.quantity for r in jobs.current_products(spark, small, out).collect()} for out in (one, two)]
    assert left[0] == left[1]
    # Posting the same carts again changes nothing, under the same batch name or another.
    accepted = sum(status == "accepted" for status, *_ in whole.values())
    assert len(jobs.post_cart_batch(spark, small, one).collect()) == len(whole)
    assert jobs.post_cart_batch(spark, small, one, batch="again").count() == 0
    receipts = rows(spark, one, "receipts")
    assert len(receipts) == accepted == len({r.receipt_number for r in receipts}) == len({r.id for r in receipts})
    lines, moves = rows(spark, one, "receipt_lines"), rows(spark, one, "stock_movements")
    assert len(lines) == len(moves) == len({r.id for r in lines})
    total = {r.id: r.total_amount for r in receipts}
    assert {p.sale_id: p.amount for p in rows(spark, one, "payments")} == total
    assert {a.entity_id for a in rows(spark, one, "audit_logs")} == set(total)
    assert {r.id: r.quantity for r in jobs.current_products(spark, small, one).collect()} == left[0]


def test_unfinished_run_does_not_count(spark, small, scratch):
    first = sorted(map(tuple, jobs.apply_stock_changes(spark, small, scratch).collect()))
    products = sorted(map(tuple, jobs.current_products(spark, small, scratch).select("id", "quantity").collect()))
    # A run that stopped before its end left products of nonsense quantity.
    write_run(jobs.current_products(spark, small, scratch).withColumn("quantity", F.lit(-1)),
              os.path.join(scratch, "products"), new_run_id(), fixed={"batch": "stopped"})
    assert sorted(map(tuple, jobs.apply_stock_changes(spark, small, scratch).collect())) == first
    again = jobs.current_products(spark, small, scratch).select("id", "quantity")
    assert sorted(map(tuple, again.collect())) == products
    moves = rows(spark, scratch, "stock_movements")
    assert len(moves) == sum(r[3] for r in first) == len(rows(spark, scratch, "audit_logs"))
    assert all(m.quantity_after == m.quantity_before + m.quantity for m in moves)


def test_jobs_share_one_product_table(spark, small, scratch):
    answers = jobs.apply_product_requests(spark, small, scratch).collect()
    assert all(r.product_id is None for r in answers if r.op == "create")
    created = sum(r.op == "create" and r.status == "applied" for r in answers)
    before = jobs.current_products(spark, small, scratch).count()
    assert before == jobs.load(spark, small, "products").count() + created
    audit = [r.action for r in rows(spark, scratch, "audit_logs")]
    assert audit.count("CREATE_PRODUCT") == created
    assert audit.count("DEACTIVATE_PRODUCT") == sum(r.op == "deactivate" and r.status == "applied" for r in answers)
    jobs.apply_stock_changes(spark, small, scratch)
    jobs.post_cart_batch(spark, small, scratch)
    jobs.rebuild_stock_balances(spark, small, scratch)
    ids = [r.id for r in jobs.current_products(spark, small, scratch).collect()]
    assert len(ids) == len(set(ids)) == before


def test_publish_dashboard_replaces(spark, small, scratch):
    first = {r.report: r.rows_written for r in jobs.publish_dashboard(spark, small, scratch).collect()}
    second = {r.report: r.rows_written for r in jobs.publish_dashboard(spark, small, scratch).collect()}
    assert first == second
    assert first["summary"] == 1 and first["active_users"] == 1
    assert first["recent_sales"] <= 20 and first["top_products"] <= 10
    assert read_latest(spark, os.path.join(scratch, "summary"), ["as_of"]).count() == 1


def test_purge_twice_removes_nothing_more(spark, small, scratch):
    first = jobs.purge_expired_sessions(spark, small, scratch).first()
    kept_dir = os.path.join(scratch, "kept")
    os.makedirs(kept_dir)
    read_latest(spark, os.path.join(scratch, "staff_sessions")).write.parquet(
        os.path.join(kept_dir, "staff_sessions.parquet"))
    second = jobs.purge_expired_sessions(spark, kept_dir, os.path.join(scratch, "again")).first()
    assert second.removed == 0 and second.kept == first.kept


def test_export_csv_has_header(spark, small, scratch):
    rows = jobs.export_sales_report(spark, small, scratch).collect()
    folder = [d for d in os.listdir(os.path.join(scratch, "export"))][0]
    run = sorted(os.listdir(os.path.join(scratch, "export", folder)))[-1]
    back = spark.read.option("header", True).csv(os.path.join(scratch, "export", folder, run))
    assert back.columns == ["receipt_number", "sale_time", "cashier", "amount", "status"]
    assert back.count() == len(rows)
    assert all(r.amount.startswith("KES ") for r in rows)


def test_publish_dashboard_api_json(spark, small, scratch):
    jobs.publish_dashboard(spark, small, scratch, api_json=True)
    folder = os.path.join(scratch, "api", "summary")
    part = [d for d in os.listdir(folder) if d.startswith("as_of=")][0]
    run = sorted(os.listdir(os.path.join(folder, part)))[-1]
    back = spark.read.json(os.path.join(folder, part, run))
    assert set(back.columns) == {"totalProducts", "totalStock", "todaySales", "todayTransactions",
                                 "activeCashiers", "activeAdmins"}
