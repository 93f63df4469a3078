"""Stock-ledger reports over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import ledger, stock_history
from tillsight.sources import load


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed running balance of every movement."""
    return ledger.stock_ledger(load(spark, root, "stock_movements"))


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows and product quantities that disagree with the recomputed ledger."""
    return ledger.ledger_audit(load(spark, root, "stock_movements"), load(spark, root, "products"))


def recomputed_low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Active products low on stock by the recomputed ledger."""
    return ledger.recomputed_low_stock(load(spark, root, "stock_movements"), load(spark, root, "products"))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """Intervals with recomputed stock at or below zero."""
    return ledger.stockout_periods(load(spark, root, "stock_movements"))


def stock_valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock value at cost per category at each month end."""
    return stock_history.stock_valuation_history(load(spark, root, "stock_movements"), load(spark, root, "products"))


def monthly_stock_card(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month, where stock came from and went."""
    return stock_history.monthly_stock_card(load(spark, root, "stock_movements"))


def sale_stock_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose lines and stock movements disagree."""
    return stock_history.sale_stock_mismatch(load(spark, root, "receipts"), load(spark, root, "receipt_lines"),
                                             load(spark, root, "stock_movements"))


def stock_age(spark: SparkSession, root: str) -> DataFrame:
    """How long the stock on hand has been there, and what it cost."""
    return stock_history.stock_age(load(spark, root, "stock_movements"), load(spark, root, "products"))
