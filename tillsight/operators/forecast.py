"""Seven-day demand forecast per product, to plan restocking ahead of low stock.

Weekly units sold per product over the last ``weeks`` weeks are smoothed exponentially
(weight alpha * (1 - alpha)^age for a week ``age`` weeks back, renormalised over the weeks
observed), which follows recent level changes while damping single spikes. The forecast is set
against stock on hand, by the catalogue and by the ledger, to flag products that would fall
below minimum stock within the week. Everything is one weighted aggregation per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.params import instant, ts
from tillsight.operators.common import completed_between, lines_of_receipts
from tillsight.operators.ledger import ledger_balances


def weekly_units(lines: DataFrame, receipts: DataFrame, as_of, weeks: int) -> DataFrame:
    """Units per (product, week age) over the ``weeks`` full weeks ending at as_of."""
    end = instant(as_of)
    start = end - dt.timedelta(weeks=weeks)
    r = (completed_between(receipts, F.lit(start), ts(end)).filter(F.col("created_at") > F.lit(start))
         .select("id", "created_at").distinct())
    ln = lines.filter(F.col("product_id").isNotNull()).select("id", "sale_id", "product_id", "quantity")
    sold = lines_of_receipts(ln, r, ["created_at"])
    age = F.floor((F.unix_micros(ts(end)) - F.unix_micros("created_at")) / F.lit(7 * 86400 * 1_000_000)).cast("int")
    return sold.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))


def demand_forecast(lines: DataFrame, receipts: DataFrame, products: DataFrame, movements: DataFrame, as_of,
                    weeks: int = 8, alpha: float = 0.5) -> DataFrame:
    """Forecast units of the next 7 days per product, over the weeks since it was created.

    Products that sold nothing are forecast at 0; sales of products that the catalogue lacks are
    forecast over all ``weeks`` weeks.
    """
    w = weekly_units(lines, receipts, as_of, weeks)
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age"))
    agg = w.groupBy("product_id").agg(
        F.sum(weight * F.col("units")).alias("weighted"),
        F.sum(F.when(F.col("age") == 0, F.col("units")).otherwise(0)).cast("bigint").alias("last_7d_units"),
        (F.sum(F.when(F.col("age") < 4, F.col("units")).otherwise(0)) / F.lit(28.0)).alias("avg_daily_28d"))
    p = products.select(F.col("id").alias("product_id"), "name", "quantity", "minimum_stock", "created_at")
    led = ledger_balances(movements).select("product_id", F.col("ledger_quantity").alias("ledger_on_hand"))
    j = p.join(agg, "product_id", "full").join(led, "product_id", "left")
    lived = F.ceil((F.unix_micros(ts(instant(as_of))) - F.unix_micros("created_at")) / F.lit(7 * 86400 * 1_000_000))
    observed = F.greatest(F.lit(1), F.least(F.lit(weeks), F.coalesce(lived, F.lit(weeks))))
    # The weights alpha * (1 - alpha)^age of the observed weeks add up to 1 - (1 - alpha)^weeks.
    j = j.withColumn("forecast_units", F.coalesce("weighted", F.lit(0.0)) / (1 - F.pow(F.lit(1 - alpha), observed)))
    j = j.fillna(0, ["last_7d_units", "avg_daily_28d"])
    daily = F.col("forecast_units") / F.lit(7.0)
    return j.select(
        "product_id", "name", F.round("forecast_units", 2).alias("forecast_units"), "last_7d_units",
        F.round("avg_daily_28d", 3).alias("avg_daily_28d"), F.col("quantity").alias("on_hand"), "ledger_on_hand",
        F.when(daily > 0, F.round(F.col("quantity") / daily, 1)).alias("days_of_cover"),
        (F.col("quantity") - F.col("forecast_units") < F.col("minimum_stock")).alias("reorder"))
