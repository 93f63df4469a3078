"""Admin stock changes applied in time order per product.

A change is rejected when it is malformed, names no product, or would take stock below zero;
a rejected change leaves stock as it was, so whether a change applies depends on the changes
before it (:mod:`tillsight.operators.stock_claims`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.stock_claims import first_come

STOCK_TYPES = ["purchase", "return", "adjustment", "damage"]
ORDER = ["created_at", "change_id"]


def change_type(col: str = "movement_type"):
    """Movement type of a change; null or empty means 'adjustment'."""
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("adjustment")).otherwise(F.col(col))


def checked_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Changes with the type that counts, the product's name and stock, and a reason if refused whatever the stock."""
    p = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock"), "name")
    reason = (F.when(F.col("product_id").isNull(), "invalid_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") == 0), "invalid_quantity")
              .when(~F.col("movement_type").isin(*STOCK_TYPES), "invalid_type")
              .when(F.col("stock").isNull(), "not_found"))
    return changes.withColumn("movement_type", change_type()).join(p, "product_id", "left").withColumn("reason", reason)


def decided_changes(checked: DataFrame) -> DataFrame:
    """Checked changes with their outcome, from ``applied`` and ``before`` (the stock found)."""
    applied = F.col("applied")
    status = F.coalesce("reason", F.when(applied, "applied").otherwise("insufficient_stock"))
    return checked.select(
        "change_id", "product_id", "movement_type", "quantity", status.alias("status"),
        F.when(applied, F.col("before")).alias("quantity_before"),
        F.when(applied, F.col("before") + F.col("quantity")).alias("quantity_after"),
        "notes", "user_id", "created_at", F.col("stock").alias("quantity_start"), "name")


def resolve_stock_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Status and before/after stock of every change."""
    checked = checked_changes(changes, products).withColumns(
        {"at": F.col("created_at"), "change": F.col("quantity"), "able": F.col("reason").isNull()})
    return decided_changes(first_come(checked, ["change_id"]))


def stock_outcomes(changes: DataFrame) -> DataFrame:
    """One row per resolved change: status and, when applied, stock before and after."""
    return changes.select("change_id", "product_id", "movement_type", "quantity", "status", "quantity_before",
                          "quantity_after")


def apply_stock(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Status of every change and, when applied, stock before and after."""
    return stock_outcomes(resolve_stock_changes(changes, products))


def stock_summary(changes: DataFrame) -> DataFrame:
    """Per product named by resolved changes: stock at start and end, changes applied and rejected."""
    applied = F.col("status") == "applied"
    ends = changes.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min_by("quantity_start", F.struct(*ORDER)).cast("int").alias("quantity_start"),
        F.max_by("quantity_after", F.when(applied, F.struct(*ORDER))).alias("_end"),
        F.count_if(applied).alias("applied"), F.count_if(~applied).alias("rejected"))
    return ends.select("product_id", "quantity_start",
                       F.coalesce("_end", F.col("quantity_start")).cast("bigint").alias("quantity_end"),
                       "applied", "rejected")


def stock_change_records(result: DataFrame, products: DataFrame, movements: DataFrame | None = None,
                         audit: DataFrame | None = None) -> dict[str, DataFrame]:
    """Ledger rows, audit rows, updated products and rejects of resolved changes.

    New movement and audit ids are the existing maximum plus the change id, so a rerun over
    the same changes yields the same rows.
    """
    def max_id(df):
        return 0 if df is None else (df.agg(F.max("id")).first()[0] or 0)

    ok = result.filter(F.col("status") == "applied")
    moves = ok.select(
        (F.lit(max_id(movements)) + F.col("change_id")).alias("id"), "product_id", "user_id",
        "movement_type", "quantity", F.col("quantity_before").cast("int").alias("quantity_before"),
        F.col("quantity_after").cast("int").alias("quantity_after"),
        F.lit(None).cast("string").alias("reference"), "notes", "created_at")
    audit_rows = ok.select(
        (F.lit(max_id(audit)) + F.col("change_id")).alias("id"), "user_id",
        F.lit("STOCK_ADJUSTMENT").alias("action"), F.lit("product").alias("entity_type"),
        F.col("product_id").alias("entity_id"),
        F.concat(F.col("name"), F.lit(": "), F.col("quantity_before").cast("string"), F.lit(" -> "),
                 F.col("quantity_after").cast("string")).alias("description"),
        F.lit(None).cast("string").alias("ip_address"), "created_at")
    last = ok.groupBy("product_id").agg(F.max_by("quantity_after", F.struct(*ORDER)).alias("_end"),
                                          F.max("created_at").alias("_at"))
    new_products = (products.join(last.withColumnRenamed("product_id", "id"), "id", "left")
                    .withColumn("quantity", F.coalesce(F.col("_end").cast("int"), F.col("quantity")))
                    .withColumn("updated_at", F.greatest("updated_at", "_at")).drop("_end", "_at"))
    rejected = result.filter(F.col("status") != "applied").select(
        "change_id", "product_id", "movement_type", "quantity", F.col("status").alias("reason"), "created_at")
    return {"stock_movements": moves, "audit_logs": audit_rows, "products": new_products,
            "rejected_changes": rejected}
