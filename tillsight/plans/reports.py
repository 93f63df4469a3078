"""Read-only reports over the shop tables in a folder, with the default parameters.

Each function takes (spark, folder) and returns the report as a DataFrame; the operators in
:mod:`tillsight.operators` take the parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import baskets, catalog, forecast, payers, shifts, sketches, sales_reports as sr, sessions as ss
from tillsight.plans.defaults import (AS_OF, LOGIN_NAME, RECEIPT_SEARCH_TEXT, SCANNED_CODE,
                                      SEARCH_TEXT, SINCE, VIEWER_ID)
from tillsight.sources import load


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per day over the last 7 days."""
    return sr.sales_summary(load(spark, root, "receipts"), AS_OF, 7)


def sales_summary_dense(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales for each of the last 7 days, zero rows included."""
    return sr.sales_summary_dense(load(spark, root, "receipts"), AS_OF, 7)


def admin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline figures."""
    return sr.admin_summary(load(spark, root, "products"), load(spark, root, "receipts"),
                            load(spark, root, "staff_sessions"), load(spark, root, "staff"), AS_OF)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions of active staff by role."""
    return sr.active_users(load(spark, root, "staff_sessions"), load(spark, root, "staff"), AS_OF)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten best sellers of the last 30 days."""
    return sr.top_products(load(spark, root, "receipt_lines"), load(spark, root, "receipts"), AS_OF, 10)


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """First 100 active products at or below minimum stock."""
    return sr.low_stock(load(spark, root, "products"))


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """Latest 20 receipt/payment rows."""
    return sr.recent_sales(load(spark, root, "receipts"), load(spark, root, "staff"),
                           load(spark, root, "payments"), AS_OF, 20)


def cashier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Cashiers with today's sales and login flag."""
    return sr.cashier_performance(load(spark, root, "staff"), load(spark, root, "receipts"),
                                  load(spark, root, "staff_sessions"), AS_OF)


def sales_history_page(spark: SparkSession, root: str) -> DataFrame:
    """First page of a viewer's receipt history."""
    return sr.sales_history_page(load(spark, root, "receipts"), load(spark, root, "staff"),
                                 VIEWER_ID, AS_OF, 50, 0)


def sales_for_viewer(spark: SparkSession, root: str) -> DataFrame:
    """Receipts visible to each staff member."""
    return sr.sales_for_viewer(load(spark, root, "staff"), load(spark, root, "receipts"), AS_OF)


def cashier_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per cashier per day."""
    return sr.cashier_daily_sales(load(spark, root, "receipts"), AS_OF)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per day split by payment method."""
    return sr.payment_mix(load(spark, root, "receipts"), load(spark, root, "payments"), AS_OF)


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Today / week / month / all-time completed sales."""
    return sr.period_totals(load(spark, root, "receipts"), AS_OF)


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost and margin per product over the period."""
    return sr.product_margin(load(spark, root, "receipt_lines"), load(spark, root, "receipts"),
                             load(spark, root, "products"), SINCE, AS_OF)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per category per day over the period."""
    return sr.category_sales(load(spark, root, "receipt_lines"), load(spark, root, "receipts"),
                             load(spark, root, "products"), SINCE, AS_OF)


def completed_since(spark: SparkSession, root: str) -> DataFrame:
    """Completed receipts of the period."""
    return sr.completed_since(load(spark, root, "receipts"), SINCE, AS_OF)


def sale_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every receipt with its lines and payments nested."""
    return sr.sale_detail(load(spark, root, "receipts"), load(spark, root, "staff"),
                          load(spark, root, "receipt_lines"), load(spark, root, "payments"))


def sales_search(spark: SparkSession, root: str) -> DataFrame:
    """Receipts matching the receipt search text."""
    return sr.sales_search(load(spark, root, "receipts"), load(spark, root, "staff"),
                           RECEIPT_SEARCH_TEXT, AS_OF)


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """The sellable catalogue."""
    return catalog.active_products(load(spark, root, "products"))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue, newest first."""
    return catalog.product_catalog(load(spark, root, "products"))


def product_search(spark: SparkSession, root: str) -> DataFrame:
    """Till search for the default text."""
    return catalog.product_search(load(spark, root, "products"), SEARCH_TEXT)


def printed_name_search(spark: SparkSession, root: str) -> DataFrame:
    """What the search box finds for every product name ever printed on a receipt."""
    printed = load(spark, root, "receipt_lines").select(F.col("product_name").alias("term"))
    return catalog.search_terms(load(spark, root, "products"), printed)


def barcode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Scan lookup of the default code."""
    return catalog.barcode_lookup(load(spark, root, "products"), SCANNED_CODE)


def barcode_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scanned cart line."""
    return catalog.barcode_status(load(spark, root, "carts"), load(spark, root, "products"))


def username_match(spark: SparkSession, root: str) -> DataFrame:
    """Login lookup of the default name."""
    return catalog.username_match(load(spark, root, "staff"), LOGIN_NAME)


def inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Stock value per category with a total."""
    return catalog.inventory_value(load(spark, root, "products"))


def role_session_count(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions per role against limits."""
    return ss.role_session_count(load(spark, root, "staff_sessions"), load(spark, root, "staff"), AS_OF)


def session_list(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions, newest login first."""
    return ss.session_list(load(spark, root, "staff_sessions"), load(spark, root, "staff"), AS_OF)


def expire_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Expired, live and kept session counts."""
    return ss.expire_sessions(load(spark, root, "staff_sessions"), AS_OF)


def login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Logins and logouts per staff member per day."""
    return ss.login_activity(load(spark, root, "audit_logs"), load(spark, root, "staff"))


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions per role at every change."""
    return ss.concurrent_sessions(load(spark, root, "staff_sessions"), load(spark, root, "staff"))


def session_capacity_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Logins that exceeded the role's session limit."""
    return ss.session_capacity_breaches(load(spark, root, "staff_sessions"), load(spark, root, "staff"))


def replay_logins(spark: SparkSession, root: str) -> DataFrame:
    """Every login decided against its role's session limit."""
    return ss.replay_logins(load(spark, root, "staff_sessions"), load(spark, root, "audit_logs"), load(spark, root, "staff"))


def touch_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session last-activity brought up to the latest audited action."""
    return ss.touch_sessions(load(spark, root, "staff_sessions"), load(spark, root, "audit_logs"))


def client_ip(spark: SparkSession, root: str) -> DataFrame:
    """Client address per session and audited request."""
    return ss.client_ip(load(spark, root, "staff_sessions"), load(spark, root, "audit_logs"))


def approx_daily_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per day."""
    return sketches.approx_daily_distinct_products(load(spark, root, "receipt_lines"), load(spark, root, "receipts"))


def basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Receipt total quantiles per month."""
    return sketches.basket_value_quantiles(load(spark, root, "receipts"))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of units sold."""
    return sketches.approx_top_products(load(spark, root, "receipt_lines"), load(spark, root, "receipts"))


def approx_distinct_payers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct mobile-money payers per month."""
    return sketches.approx_distinct_payers(load(spark, root, "payments"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day demand forecast per product."""
    return forecast.demand_forecast(load(spark, root, "receipt_lines"), load(spark, root, "receipts"),
                                    load(spark, root, "products"), load(spark, root, "stock_movements"), AS_OF)


def shift_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cash expected against declared per cashier shift."""
    return sr.shift_reconciliation(load(spark, root, "cashier_shifts"), load(spark, root, "payments"),
                                   load(spark, root, "receipts"), AS_OF)


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per weekday and hour over the period."""
    return sr.sales_by_hour(load(spark, root, "receipts"), SINCE, AS_OF)


def cashier_voids(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled and refunded receipts per cashier over the period."""
    return sr.cashier_voids(load(spark, root, "receipts"), load(spark, root, "staff"), SINCE, AS_OF)


def cashier_shift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Receipts, payment mix and voids of every cashier shift."""
    return shifts.cashier_shift_summary(load(spark, root, "cashier_shifts"), load(spark, root, "receipts"),
                                        load(spark, root, "payments"))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, with their lift over chance."""
    return baskets.product_pairs(load(spark, root, "receipt_lines"), load(spark, root, "receipts"))


def payer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Mobile-money customers who came back, by month of their first payment."""
    return payers.payer_retention(load(spark, root, "payments"))
