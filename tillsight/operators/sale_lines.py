"""Sale lines as facts: what was really paid for each, and which product it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import trim_ws

WHOLE = "decimal(38,0)"


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast(WHOLE)


def sales_facts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line of a completed receipt, with its part of what the customer paid.

    The receipt's total is spread over its lines by their prices, or evenly if those add up to 0. Parts
    are rounded down to a cent; the cents left over go to the lines that lost most, so the parts add up to
    the total. A receipt without lines keeps its total in one row without a line.
    """
    r = (receipts.filter(F.col("status") == "completed")
         .select(F.col("id").alias("sale_id"), F.to_date("created_at").alias("sale_date"), "cashier_id", "total_amount").distinct())
    ln = lines.select("sale_id", F.col("id").alias("line_id"), "product_id", "quantity", "total_price").distinct()
    sale = Window.partitionBy("sale_id")
    rows = r.join(ln, "sale_id", "left").withColumn("_sum", F.sum(_cents("total_price")).over(sale).cast(WHOLE))
    even = F.col("_sum") == 0
    weight = F.when(even, F.lit(1).cast(WHOLE)).otherwise(_cents("total_price") * F.signum("_sum").cast("int")).cast(WHOLE)
    whole = F.when(even, F.count("*").over(sale).cast(WHOLE)).otherwise(F.abs("_sum")).cast(WHOLE)
    rows = rows.withColumn("_total", _cents("total_amount")).withColumn("_whole", whole).withColumn("_exact", (F.col("_total") * weight).cast(WHOLE))
    rows = rows.withColumn("_lost", F.pmod("_exact", "_whole").cast(WHOLE))
    rows = rows.withColumn("_down", F.expr("(_exact - _lost) div _whole"))
    missing = F.col("_total") - F.sum("_down").over(sale)
    rank = F.row_number().over(sale.orderBy(F.desc("_lost"), "line_id"))
    cents = F.when(F.col("line_id").isNull(), F.col("_total")).otherwise(F.col("_down") + F.when(rank <= missing, 1).otherwise(0))
    return rows.select("sale_id", "line_id", "sale_date", "cashier_id", "product_id", "quantity",
                       (cents.cast("decimal(24,0)") / 100).cast("decimal(22,2)").alias("net_amount"))


def relink_sale_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines without a known product, and the product that their barcode, or else their name, belongs to.

    A product is only given when no other one matches as well.
    """
    known = products.select(F.col("id").alias("product_id"))
    lost = (lines.select(F.col("id").alias("line_id"), "product_id", trim_ws(F.col("barcode")).alias("barcode"),
                         F.lower(trim_ws(F.col("product_name"))).alias("name")).distinct()
            .join(known, "product_id", "left_anti"))
    # One row per barcode or name, so a line meets at most one row however many products share it.
    owners = lambda text, name: (products.select(text.alias(name), "id").filter(F.col(name) != "").groupBy(name)
                                 .agg(F.count("*").alias(f"{name}s"), F.min("id").alias(f"{name}_id")))
    found = (lost.join(owners(trim_ws(F.col("barcode")), "barcode"), "barcode", "left")
             .join(owners(F.lower(trim_ws(F.col("name"))), "name"), "name", "left"))
    by = F.when(F.col("barcodes").isNotNull(), "barcode").when(F.col("names").isNotNull(), "name")
    n = F.coalesce("barcodes", "names", F.lit(0))
    return found.select("line_id", by.alias("matched_by"), n.cast("bigint").alias("candidates"),
                        F.when(n == 1, F.coalesce("barcode_id", "name_id")).alias("product_id"))
