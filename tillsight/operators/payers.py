"""Mobile-money customers over time, known by their phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.phones import canonical_phone


def payer_retention(payments: DataFrame) -> DataFrame:
    """Per month of first payment and months since: how many payers paid again, how often and how much."""
    paid = (payments.filter((F.col("payment_method") == "mpesa") & (F.col("status") == "completed"))
            .select("id", canonical_phone(F.col("phone_number")).alias("payer"), F.trunc("created_at", "month").alias("month"), "amount")
            .filter(F.col("payer").isNotNull()).distinct())
    monthly = paid.groupBy("payer", "month").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    # A payer has one row a month, so the window stays small whoever pays most.
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("payer")))
    later = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("payers"), F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("payers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select("cohort_month", "months_later", "cohort_size", "payers", "payments", "amount")
