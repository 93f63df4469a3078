"""Approximate figures for dashboards over long histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch per group,
merged across partitions, so no group's values are ever gathered in one place. Quantiles use
``percentile_approx``, whose results are actual values with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.params import utc_date
from tillsight.functions.phones import canonical_phone
from tillsight.operators.common import completed_between, lines_of_receipts

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/10000 of the group's count.
QUANTILE_ACCURACY = 10000


def _sold_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    r = completed_between(receipts).select("id", "created_at").distinct()
    ln = lines.filter(F.col("product_id").isNotNull()).select("id", "sale_id", "product_id", "quantity")
    return lines_of_receipts(ln, r, ["created_at"])


def approx_daily_distinct_products(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Estimated distinct products sold per UTC day, with the exact receipt count."""
    ln = _sold_lines(lines, receipts).withColumn("sale_date", utc_date("created_at"))
    # Two separate aggregates: a sketch per day (few, fixed-size buffers) and the exact receipt
    # count from distinct (day, receipt) pairs. Combined in one aggregate, the distinct count
    # would make Spark carry a sketch buffer per (day, receipt) group.
    products = ln.groupBy("sale_date").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("distinct_products"))
    per_day = ln.select("sale_date", "sale_id").distinct().groupBy("sale_date").agg(F.count("*").alias("receipts"))
    return products.join(per_day, "sale_date")


def basket_value_quantiles(receipts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of completed receipt totals per UTC month."""
    r = completed_between(receipts).select("id", "created_at", "total_amount").distinct()
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = r.groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start")).agg(
        F.count("*").alias("receipts"), q.alias("q"))
    return g.select("month_start", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_top_products(lines: DataFrame, receipts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold.

    Units per product are summed with map-side combining (one row per product leaves each
    task, whatever the skew), so the figures are exact and no more than 1/share products
    qualify.
    """
    ln = _sold_lines(lines, receipts)
    per = ln.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per.agg(F.sum("units")).scalar()
    return per.filter(F.col("units") >= total * F.lit(share)).select(
        "product_id", F.col("units").cast("double").alias("approx_units"))


def approx_distinct_payers(payments: DataFrame) -> DataFrame:
    """Estimated distinct mobile-money payers per UTC month, by normalised phone number."""
    p = (payments.filter((F.col("payment_method") == "mpesa") & (F.col("status") == "completed"))
         .select("id", "created_at", canonical_phone(F.col("phone_number"), strict_prefix=False).alias("phone"))
         .filter(F.col("phone").isNotNull()).distinct())
    return p.groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start")).agg(
        F.approx_count_distinct("phone", DISTINCT_RSD).cast("double").alias("payers"),
        F.count("*").alias("payments"))
