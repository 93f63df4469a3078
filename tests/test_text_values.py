"""Numerals and white space in untrusted text, and totals over nothing."""
from tillsight.operators.catalog import inventory_value
from tillsight.sources.schemas import PRODUCTS


def test_inventory_without_active_products_has_a_total(spark):
    rows = inventory_value(spark.createDataFrame([], PRODUCTS)).collect()
    assert [(r.category, r.is_total, r.products, r.cost_value) for r in rows] == [(None, True, 0, 0)]
