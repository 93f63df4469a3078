"""Declared schemas of the shop tables and request logs.

Timestamps are UTC instants, money is decimal(12,2). The ``nullable`` flag records the schema's
NOT NULL rules; Spark does not enforce it on read, the quality checks do.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


L, I, S, B, T, M = LongType(), IntegerType(), StringType(), BooleanType(), TimestampType(), MONEY

STAFF = _schema(
    ("id", L, False), ("username", S, False), ("full_name", S, False), ("role", S, False),
    ("is_active", B, False), ("created_at", T, False), ("updated_at", T, False))

STAFF_SESSIONS = _schema(
    ("id", L, False), ("user_id", L, False), ("login_at", T, False), ("last_activity", T, False),
    ("expires_at", T, False), ("ip_address", S, True), ("user_agent", S, True))

PRODUCTS = _schema(
    ("id", L, False), ("barcode", S, False), ("name", S, False), ("description", S, True),
    ("buying_price", M, False), ("selling_price", M, False), ("quantity", I, False),
    ("minimum_stock", I, False), ("category", S, True), ("unit", S, False), ("is_active", B, False),
    ("created_by", L, True), ("created_at", T, False), ("updated_at", T, False))

STOCK_MOVEMENTS = _schema(
    ("id", L, False), ("product_id", L, False), ("user_id", L, True), ("movement_type", S, False),
    ("quantity", I, False), ("quantity_before", I, False), ("quantity_after", I, False),
    ("reference", S, True), ("notes", S, True), ("created_at", T, False))

RECEIPTS = _schema(
    ("id", L, False), ("receipt_number", S, False), ("cashier_id", L, True), ("subtotal", M, False),
    ("discount", M, False), ("tax", M, False), ("total_amount", M, False), ("status", S, False),
    ("created_at", T, False), ("completed_at", T, True))

RECEIPT_LINES = _schema(
    ("id", L, False), ("sale_id", L, False), ("product_id", L, True), ("barcode", S, True),
    ("product_name", S, False), ("quantity", I, False), ("unit_price", M, False),
    ("discount", M, False), ("total_price", M, False))

PAYMENTS = _schema(
    ("id", L, False), ("sale_id", L, False), ("payment_method", S, False), ("amount", M, False),
    ("status", S, False), ("phone_number", S, True), ("mpesa_receipt_number", S, True),
    ("mpesa_checkout_request_id", S, True), ("mpesa_merchant_request_id", S, True),
    ("transaction_reference", S, True), ("created_at", T, False), ("completed_at", T, True))

CASHIER_SHIFTS = _schema(
    ("id", L, False), ("cashier_id", L, False), ("opening_cash", M, False),
    ("closing_cash", M, True), ("opened_at", T, False), ("closed_at", T, True), ("status", S, False))

AUDIT_LOGS = _schema(
    ("id", L, False), ("user_id", L, True), ("action", S, False), ("entity_type", S, True),
    ("entity_id", L, True), ("description", S, True), ("ip_address", S, True),
    ("created_at", T, False))

CART_LINE = StructType([StructField("product_id", S, True), StructField("barcode", S, True),
                        StructField("quantity", S, True)])

CARTS = _schema(
    ("cart_id", L, False), ("cashier_id", L, False), ("payment_method", S, True),
    ("amount_received", M, True), ("submitted_at", T, False),
    ("lines", ArrayType(CART_LINE, True), True))

STOCK_CHANGES = _schema(
    ("change_id", L, False), ("product_id", L, True), ("quantity", I, True),
    ("movement_type", S, True), ("notes", S, True), ("user_id", L, False), ("created_at", T, False))

PRODUCT_REQUESTS = _schema(
    ("request_id", L, False), ("op", S, False), ("product_id", L, True), ("barcode", S, True),
    ("name", S, True), ("description", S, True), ("category", S, True), ("unit", S, True),
    ("buying_price", M, True), ("selling_price", M, True), ("quantity", I, True),
    ("minimum_stock", I, True), ("is_active", B, True), ("present", ArrayType(S, True), False),
    ("user_id", L, False), ("requested_at", T, False))

SCHEMAS: dict[str, StructType] = {
    "staff": STAFF,
    "staff_sessions": STAFF_SESSIONS,
    "products": PRODUCTS,
    "stock_movements": STOCK_MOVEMENTS,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "payments": PAYMENTS,
    "cashier_shifts": CASHIER_SHIFTS,
    "audit_logs": AUDIT_LOGS,
    "carts": CARTS,
    "stock_changes": STOCK_CHANGES,
    "product_requests": PRODUCT_REQUESTS,
}

# The nine shop tables (the request logs are inputs of the change jobs, not shop state).
SHOP_TABLES = ["staff", "staff_sessions", "products", "stock_movements", "receipts",
               "receipt_lines", "payments", "cashier_shifts", "audit_logs"]

# Main time column of each shop table; clean copies are partitioned by its UTC date.
# receipt_lines has none of its own and is written unpartitioned.
TIME_COLUMNS = {
    "staff": "created_at",
    "staff_sessions": "login_at",
    "products": "created_at",
    "stock_movements": "created_at",
    "receipts": "created_at",
    "receipt_lines": None,
    "payments": "created_at",
    "cashier_shifts": "opened_at",
    "audit_logs": "created_at",
}


def not_null_columns(table: str) -> list[str]:
    """Columns the schema declares NOT NULL."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]
