"""Cashier shifts: what was rung, paid and voided between the opening and the closing of a till."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.running import hour_bucket, running

MONEY = "decimal(22,2)"
COUNTS = ["receipts", "completed", "voids"]
SUMS = ["sales", "cash", "mpesa", "card", "void_amount"]
OPEN_END = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def cashier_shift_summary(shifts: DataFrame, receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per shift with its receipts, completed sales, payment mix and voids.

    A shift's figure is the cashier's running total at its end less that at its start. So
    overlapping shifts each get their full figures, and no receipt is paired with every shift of a
    busy till.
    """
    r = (receipts.filter(F.col("cashier_id").isNotNull())
         .select("id", "cashier_id", "created_at", "status", "total_amount").distinct())
    done, void = F.col("status") == "completed", F.col("status").isin("cancelled", "refunded")
    amount = F.col("total_amount")
    rung = r.select("cashier_id", F.col("created_at").alias("at"), F.lit(1).alias("receipts"),
                    F.when(done, 1).alias("completed"), F.when(void, 1).alias("voids"),
                    F.when(done, amount).alias("sales"), F.when(void, amount).alias("void_amount"))
    paid = (payments.filter(done).select("id", "sale_id", "payment_method", "amount", "created_at").distinct()
            .join(r.select(F.col("id").alias("sale_id"), "cashier_id"), "sale_id")
            .select("cashier_id", F.col("created_at").alias("at"),
                    *[F.when(F.col("payment_method") == m, F.col("amount")).alias(m) for m in ("cash", "mpesa", "card")]))
    opened = F.col("opened_at")
    closed = F.greatest(opened, F.coalesce("closed_at", F.lit(OPEN_END)))
    ends = shifts.select(
        F.col("id").alias("shift_id"), "cashier_id", "opened_at", "closed_at",
        F.explode(F.array(F.struct(opened.alias("at"), F.lit(-1).alias("sign")),
                          F.struct(closed.alias("at"), F.lit(1).alias("sign")))).alias("end"))
    # At one instant an end comes before what happened then: openings include it, closings do not.
    line = (rung.unionByName(paid, allowMissingColumns=True).withColumn("kind", F.lit(1))
            .unionByName(ends.select("*", "end.*").drop("end").withColumn("kind", F.lit(0)), allowMissingColumns=True))
    figures = COUNTS + SUMS
    line = running(line, ["cashier_id"], ["at", "kind"], figures, [f"{f}_before" for f in figures], hour_bucket("at"),
                   inclusive=False)
    total = {f: F.coalesce(F.sum(F.col("sign") * F.col(f"{f}_before")), F.lit(0))
             .cast("bigint" if f in COUNTS else MONEY).alias(f) for f in figures}
    return (line.filter(F.col("kind") == 0).groupBy("shift_id", "cashier_id", "opened_at", "closed_at")
            .agg(*[total[f] for f in ("receipts", "completed", "sales", "cash", "mpesa", "card", "voids",
                                      "void_amount")]))
