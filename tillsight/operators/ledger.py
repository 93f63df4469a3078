"""Stock ledger: balances recomputed from signed movements, and what disagrees with them.

Balances are running sums of the signed quantity per product, from 0. The running sums are
bucketed (by hour of created_at, or by a range of ids when the order is by id), so a product
on a tenth or a third of all ledger rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.running import hour_bucket, running
from tillsight.session import settled


def unique_movements(movements: DataFrame) -> DataFrame:
    """Movements, one row per id (replayed deliveries are identical copies)."""
    return movements.distinct()


def id_bucket(df: DataFrame, col: str = "id", rows_per_bucket: int = 1 << 17) -> Column:
    """A bucket column that never decreases with ``col``, about ``rows_per_bucket`` rows each.

    The width comes from one aggregate (min, max, count) over the column, so dense and sparse
    id ranges both give bounded buckets.
    """
    lo, hi, n = df.agg(F.min(col), F.max(col), F.count(col)).first()
    if not n:
        return F.lit(0)
    width = max(1, int((hi - lo) / max(n, 1) * rows_per_bucket))
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width))


def stock_ledger(movements: DataFrame) -> DataFrame:
    """Running balance of every product by (created_at, id), ignoring recorded before/after."""
    m = unique_movements(movements.select("id", "product_id", "created_at", "movement_type", "quantity",
                                          "quantity_before", "quantity_after"))
    led = running(m, ["product_id"], ["created_at", "id"], "quantity", "balance_after",
                  hour_bucket("created_at"))
    after = F.col("balance_after").cast("bigint")
    return led.select("id", "product_id", "created_at", "movement_type", "quantity",
                      (after - F.col("quantity")).alias("balance_before"), after.alias("balance_after"),
                      F.col("quantity_before").alias("recorded_before"),
                      F.col("quantity_after").alias("recorded_after"))


def ledger_balances(movements: DataFrame) -> DataFrame:
    """Per product: ledger quantity (sum of movements), movement count and last movement time."""
    m = unique_movements(movements.select("id", "product_id", "quantity", "created_at"))
    return m.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("ledger_quantity"),
        F.count("*").alias("movements"), F.max("created_at").alias("last_movement_at"))


def ledger_audit(movements: DataFrame, products: DataFrame, rows_per_bucket: int = 1 << 17) -> DataFrame:
    """Ledger rows and product quantities that disagree with the ledger recomputed in id order.

    Issues per movement: 'arithmetic' (after <> before + quantity), 'chain' (before <> the
    previous movement's after, 0 for the first), 'balance' (after <> recomputed running sum);
    per product: 'final' (quantity <> last recomputed balance, 0 without movements).
    """
    m = unique_movements(movements.select("id", "product_id", "quantity", "quantity_before",
                                          "quantity_after"))
    bucket = id_bucket(m, "id", rows_per_bucket)
    led = running(m, ["product_id"], ["id"], "quantity", "recomputed", bucket)
    # Previous movement's recorded after: inside the bucket by lag, across buckets from the last
    # row of the product's latest earlier bucket.
    b = led.withColumn("_b", bucket)
    w = Window.partitionBy("product_id", "_b").orderBy("id")
    b = b.withColumn("_prev_in", F.lag("quantity_after").over(w))
    last = b.groupBy("product_id", "_b").agg(F.max_by("quantity_after", "id").alias("_last"))
    wb = Window.partitionBy("product_id").orderBy("_b")
    last = last.select(F.col("product_id").alias("_p"), F.col("_b").alias("_bb"),
                       F.lag("_last").over(wb).alias("_prev_bucket"))
    b = b.join(last, (b["product_id"] == last["_p"]) & (b["_b"] == last["_bb"])).drop("_p", "_bb")
    is_first_in_bucket = F.row_number().over(w) == 1
    prev_after = F.when(is_first_in_bucket, F.coalesce("_prev_bucket", F.lit(0))).otherwise(F.col("_prev_in"))
    b = b.withColumn("_prev", prev_after.cast("bigint"))
    before, after, q = (F.col("quantity_before").cast("bigint"), F.col("quantity_after").cast("bigint"),
                        F.col("quantity").cast("bigint"))
    rec = F.col("recomputed").cast("bigint")
    findings = F.array(
        F.when(after != before + q, F.struct(F.lit("arithmetic").alias("issue"),
                                             (before + q).alias("expected"), after.alias("actual"))),
        F.when(before != F.col("_prev"), F.struct(F.lit("chain").alias("issue"),
                                                  F.col("_prev").alias("expected"), before.alias("actual"))),
        F.when(after != rec, F.struct(F.lit("balance").alias("issue"), rec.alias("expected"),
                                      after.alias("actual"))))
    per_move = (b.select("id", "product_id", F.explode(F.filter(findings, lambda x: x.isNotNull())).alias("f"))
                .select(F.lit("movement").alias("kind"), "id", "f.issue", "product_id",
                        "f.expected", "f.actual"))
    bal = m.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("balance"))
    p = products.select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("actual"))
    per_product = (p.join(bal, "product_id", "left")
                   .withColumn("expected", F.coalesce("balance", F.lit(0).cast("bigint")))
                   .filter(F.col("expected") != F.col("actual"))
                   .select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                           F.lit("final").alias("issue"), "product_id", "expected", "actual"))
    return per_move.unionByName(per_product)


def recomputed_low_stock(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Active products whose ledger balance is at or below minimum stock; all of them, ordered."""
    bal = ledger_balances(movements).select("product_id", "ledger_quantity")
    p = products.filter(F.col("is_active")).select(
        F.col("id").alias("product_id"), "name", F.col("quantity").alias("stored_quantity"), "minimum_stock")
    j = p.join(bal, "product_id", "left").withColumn(
        "ledger_quantity", F.coalesce("ledger_quantity", F.lit(0).cast("bigint")))
    return (j.filter(F.col("ledger_quantity") <= F.col("minimum_stock"))
            .select(F.col("product_id").alias("id"), "name", "ledger_quantity", "stored_quantity",
                    "minimum_stock")
            .orderBy("ledger_quantity", "name", "id"))


def stockout_periods(movements: DataFrame) -> DataFrame:
    """Intervals in which a product's recomputed stock was at or below zero.

    Rows at or below zero form runs; a run starts where the balance falls from above zero (or
    at the first movement) and ends at the next movement that lifts it above zero.
    """
    m = unique_movements(movements.select("id", "product_id", "quantity", "created_at"))
    # Keys without nulls: rows then stay in the task of their product and hour for every step of a running sum.
    m = m.select("id", "quantity", "created_at", F.coalesce("product_id", F.lit(0)).alias("_product"),
                 F.col("product_id").isNull().alias("_none"), F.lit(1).alias("_one"))
    keys, order, bucket = ["_product", "_none"], ["created_at", "id"], hour_bucket("created_at")
    led = running(m, keys, order, ["quantity", "_one"], ["bal", "_nth"], bucket)
    before = F.col("bal") - F.col("quantity")
    low = F.col("bal") <= 0
    led = led.withColumn("_start", (low & ((F.col("_nth") == 1) | (before > 0))).cast("int")) \
        .withColumn("_end", (F.col("bal") > 0) & (before <= 0) & (F.col("_nth") > 1))
    # Only rows in or at the end of a run are numbered; stored, so that the balances are worked out once.
    led = settled(led.filter(low | F.col("_end")).select(*keys, *order, "bal", "_start"))
    led = running(led, keys, order, "_start", "_run", bucket)
    runs = led.groupBy(*keys, "_run").agg(
        F.min(F.when(low, F.col("created_at"))).alias("start_at"), F.min(F.when(~low, F.col("created_at"))).alias("end_at"),
        F.min(F.when(low, F.col("bal"))).cast("bigint").alias("lowest_balance"))
    # Movements without a product are no product's stock, so nothing ends their periods.
    return runs.filter(F.col("start_at").isNotNull()).select(
        F.when(~F.col("_none"), F.col("_product")).alias("product_id"), "start_at",
        F.when(~F.col("_none"), F.col("end_at")).alias("end_at"), "lowest_balance")


def stock_discrepancies(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: stored quantity against the ledger's, with movement count."""
    bal = ledger_balances(movements)
    p = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stored_quantity"))
    j = p.join(bal, "product_id", "left")
    ledger_q = F.coalesce("ledger_quantity", F.lit(0).cast("bigint"))
    return j.select("product_id", "stored_quantity", ledger_q.alias("ledger_quantity"),
                    (F.col("stored_quantity").cast("bigint") - ledger_q).alias("difference"),
                    F.coalesce("movements", F.lit(0).cast("bigint")).alias("movements"),
                    "last_movement_at")
