"""Request-processing queries over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import carts as C
from tillsight.operators import products as P
from tillsight.operators import stock as S
from tillsight.plans import jobs
from tillsight.session import run_dir
from tillsight.sources import load


def clean_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed cart lines with rejection reasons."""
    return C.clean_cart_lines(load(spark, root, "carts"))


def validate_carts(spark: SparkSession, root: str) -> DataFrame:
    """Stand-alone validation of every cart."""
    return C.validate_carts(load(spark, root, "carts"), load(spark, root, "products"))


def price_carts(spark: SparkSession, root: str) -> DataFrame:
    """Totals and change of valid carts."""
    return C.price_carts(load(spark, root, "carts"), load(spark, root, "products"))


def allocate_carts(spark: SparkSession, root: str) -> DataFrame:
    """First-come allocation of stock to carts."""
    return C.allocate_carts(load(spark, root, "carts"), load(spark, root, "products"))


def post_sales(spark: SparkSession, root: str) -> DataFrame:
    """New receipts of the accepted carts, posted with all their records into a fresh folder."""
    return jobs.posted_receipts(spark, root, run_dir(spark, "sales"))


def apply_stock(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every admin stock change, applied with all records into a fresh folder."""
    return S.stock_outcomes(jobs.resolved_stock_changes(spark, root, run_dir(spark, "stock")))


def patch_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after the update requests."""
    return P.patch_products(load(spark, root, "product_requests"), load(spark, root, "products"))


def create_products(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the creation requests, applied with all records into a fresh folder."""
    return P.creation_outcomes(jobs.change_catalogue(spark, root, run_dir(spark, "create"), ops=("create",)))


def deactivate_products(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the deactivation requests, applied with all records into a fresh folder."""
    return P.deactivation_outcomes(
        jobs.change_catalogue(spark, root, run_dir(spark, "deactivate"), ops=("deactivate",)))
