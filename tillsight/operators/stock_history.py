"""Stock by month from the ledger's signed quantities, and sales that the ledger does not match.

Movements are first summed per month, so the running balances range over months, not movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import trim_ws
from tillsight.operators.running import running
from tillsight.session import settled

# Column of the stock card -> movement type.
CARD = {"openings": "opening", "purchases": "purchase", "sales": "sale", "returns": "return",
        "adjustments": "adjustment", "damages": "damage"}


def stock_valuation_history(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Units and cost value of the stock per category at each month end, quiet months included."""
    category = F.lower(trim_ws(F.col("category")))
    p = products.select(F.col("id").alias("product_id"), "buying_price",
                        F.when(category != "", category).alias("category"))
    m = movements.select("id", "product_id", "quantity", "created_at").distinct()
    per_product = m.groupBy("product_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("quantity").alias("q"))
    monthly = (per_product.join(p, "product_id").groupBy("category", "month")
               .agg(F.sum("q").alias("q"), F.sum(F.col("q") * F.col("buying_price")).alias("v")))
    w = Window.partitionBy("category").orderBy("month")
    # A balance stands until the month before the category's next movement, or to the last month.
    following = F.add_months(F.lead("month").over(w), -1)
    held = monthly.select("category", "month", F.sum("q").over(w).alias("units"), F.sum("v").over(w).alias("cost"),
                          following.alias("until"))
    last = monthly.agg(F.max("month")).scalar()
    months = F.sequence("month", F.coalesce("until", last), F.expr("interval 1 month"))
    return held.withColumn("month", F.explode(months)).select(
        F.last_day("month").alias("month_end"), "category", F.col("units").cast("bigint").alias("units"),
        F.col("cost").cast("decimal(38,2)").alias("cost_value"))


def monthly_stock_card(movements: DataFrame) -> DataFrame:
    """Per product and month with movements: opening balance, change per movement type, closing balance."""
    m = movements.select("id", "product_id", "movement_type", "quantity", "created_at").distinct()
    monthly = m.groupBy("product_id", F.trunc("created_at", "month").alias("month_start")).agg(
        F.sum("quantity").alias("change"),
        *[F.coalesce(F.sum(F.when(F.col("movement_type") == t, F.col("quantity"))), F.lit(0)).cast("bigint").alias(c)
          for c, t in CARD.items()])
    end = F.sum("change").over(Window.partitionBy("product_id").orderBy("month_start"))
    return monthly.withColumn("balance_end", end.cast("bigint")).select(
        "product_id", "month_start", (F.col("balance_end") - F.col("change")).cast("bigint").alias("balance_start"),
        *CARD, "balance_end")


def sale_stock_mismatch(receipts: DataFrame, lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Receipt numbers and products whose units sold differ from the units taken from stock."""
    sold = (receipts.filter(F.col("status").isin("completed", "refunded"))
            .select(F.col("id").alias("sale_id"), "receipt_number").distinct())
    units = (lines.filter(F.col("product_id").isNotNull()).select("id", "sale_id", "product_id", "quantity").distinct()
             .join(sold, "sale_id")
             .select("receipt_number", "product_id", F.col("quantity").alias("sold"), F.lit(0).alias("moved")))
    taken = (movements.filter(F.col("movement_type") == "sale").select("id", "reference", "product_id", "quantity")
             .distinct().select(F.col("reference").alias("receipt_number"), "product_id", F.lit(0).alias("sold"),
                                (-F.col("quantity")).alias("moved")))
    return (units.unionByName(taken).groupBy("receipt_number", "product_id")
            .agg(F.sum("sold").alias("sold_units"), F.sum("moved").alias("moved_units"))
            .filter(F.col("sold_units") != F.col("moved_units")))


def stock_age(movements: DataFrame, products: DataFrame) -> DataFrame:
    """The receipts of goods that the stock on hand comes from, if the oldest goods leave first.

    Units still there are those received last: going back from the latest movement that added stock, each
    gives its whole quantity until the balance is reached.
    """
    m = movements.select("id", "product_id", "quantity", "created_at").distinct()
    balance = m.groupBy("product_id").agg(F.sum("quantity").alias("balance")).filter("balance > 0")
    added = (m.filter("quantity > 0").join(balance, "product_id")
             .withColumn("_back", -F.unix_micros("created_at")).withColumn("_back_id", -F.col("id")))
    added = running(settled(added), ["product_id"], ["_back", "_back_id"], "quantity", "_later", F.floor(F.col("_back") / F.lit(3_600_000_000)),
                    inclusive=False)
    left = F.least(F.col("quantity"), F.col("balance") - F.coalesce("_later", F.lit(0))).cast("bigint")
    p = products.select(F.col("id").alias("product_id"), "buying_price")
    return added.withColumn("units_left", left).filter("units_left > 0").join(p, "product_id", "left").select(
        F.col("id").alias("movement_id"), "product_id", F.col("created_at").alias("received_at"), "units_left",
        (F.col("units_left") * F.col("buying_price")).cast("decimal(22,2)").alias("cost_value"))
