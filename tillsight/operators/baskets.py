"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.common import completed_between


def product_pairs(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every pair of products that share a completed receipt: how often, and its lift over chance.

    Pairs are formed inside each receipt and counted before the shuffle, so a product on many
    receipts is never joined with itself.
    """
    sold = completed_between(receipts).select(F.col("id").alias("sale_id")).distinct()
    baskets = (lines.filter(F.col("product_id").isNotNull()).select("sale_id", "product_id")
               .join(sold, "sale_id", "left_semi")
               .groupBy("sale_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    each = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts")))
    a, b = (each.select(F.col("item").alias(f"product_{x}"), F.col("n").alias(f"receipts_{x}")) for x in "ab")
    total = baskets.agg(F.count("*").cast("double")).scalar()
    lift = F.col("receipts") * total / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))
