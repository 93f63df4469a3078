"""Deletions carried along references, on built rows and on written tables."""

import os

from tillsight.operators.deletion import delete_rows
from tillsight.plans import jobs
from tillsight.sources import load
from tillsight.sources.sinks import read_latest


def test_rows_with_two_deleted_parents(spark):
    ids = lambda *rows: spark.createDataFrame([(i,) for i in rows], "id long")
    tables = {
        "stock_movements": spark.createDataFrame([(1, 10, 1), (2, 10, 2), (3, 11, 1), (4, None, 1), (5, 99, 98), (3, 11, 1)], "id long, product_id long, user_id long"),
        "receipt_lines": spark.createDataFrame([(1, 7, 10), (2, 8, 10), (3, 7, 11), (4, 8, None)], "id long, sale_id long, product_id long"),
        "payments": spark.createDataFrame([(1, 7), (2, 8)], "id long, sale_id long"),
        "receipts": spark.createDataFrame([(7, 1), (8, 1)], "id long, cashier_id long"),
        "products": spark.createDataFrame([(10, 1), (11, 1), (12, None)], "id long, created_by long"),
        "staff": ids(1, 2),
    }
    done = delete_rows(tables, {"staff": ids(1), "products": ids(10), "receipts": ids(7)})
    assert {tuple(r) for r in done.effects.collect()} == {
        ("stock_movements", 1, "product_id", 10, "removed"), ("stock_movements", 2, "product_id", 10, "removed"),
        ("stock_movements", 3, "user_id", 1, "set_null"), ("stock_movements", 4, "user_id", 1, "set_null"),
        ("receipt_lines", 1, "sale_id", 7, "removed"), ("receipt_lines", 3, "sale_id", 7, "removed"), ("receipt_lines", 2, "product_id", 10, "set_null"),
        ("payments", 1, "sale_id", 7, "removed"), ("receipts", 8, "cashier_id", 1, "set_null"), ("products", 11, "created_by", 1, "set_null")}
    left = {name: sorted(map(tuple, df.select(*tables[name].columns).collect()), key=repr) for name, df in done.tables.items()}
    assert left == {"staff": [(2,)], "products": [(11, None), (12, None)], "receipts": [(8, None)], "payments": [(2, 8)],
                    "receipt_lines": [(2, 8, None), (4, 8, None)], "stock_movements": [(3, 11, None), (3, 11, None), (4, None, None), (5, 99, 98)]}


def test_written_tables_name_nobody_deleted(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    effects = jobs.delete_inactive(spark, root, scratch)
    assert effects.count() == effects.select("table_name", "row_id", "column_name").distinct().count() > 0
    staff = read_latest(spark, os.path.join(scratch, "staff"))
    assert staff.count() == load(spark, root, "staff").filter("is_active").count()
    gone = load(spark, root, "staff").filter("not is_active").select("id")
    for table, column in (("staff_sessions", "user_id"), ("receipts", "cashier_id"), ("audit_logs", "user_id"), ("products", "created_by")):
        rows = read_latest(spark, os.path.join(scratch, table))
        assert rows.columns == load(spark, root, table).columns
        assert rows.join(gone.withColumnRenamed("id", column), column, "left_semi").count() == 0
    assert read_latest(spark, os.path.join(scratch, "receipts")).count() == load(spark, root, "receipts").count()
