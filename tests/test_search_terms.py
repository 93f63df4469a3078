"""Searching many terms at once finds what the search box finds for each."""

import os

from tillsight.operators.catalog import product_search, search_terms
from tillsight.sources import load


def test_same_as_single_searches(spark, data_dir):
    products = load(spark, os.path.join(data_dir, "odd"), "products")
    some = [r.name for r in products.select("name").limit(6).collect()]
    terms = ["a", "%", "_", "%%_", "ER", "e%r", "m_l", "6", "0012", "SKU-", "é", "zzzz", "  milk ", *some, *[n[2:7] for n in some]]
    found = {}
    for r in search_terms(products, spark.createDataFrame([(t,) for t in [*terms, "a", "", " ", "\\", None]], "term string")).orderBy("place").collect():
        found.setdefault(r.term, []).append(r.product_id)
    for term in terms:
        if term.strip():
            assert found.get(term.strip(), []) == [r.id for r in product_search(products, term).select("id").collect()], term
    assert set(found) <= {t.strip() for t in terms}


def test_runs_of_characters_are_not_sent_whole_to_every_executor(spark, data_dir):
    products = load(spark, os.path.join(data_dir, "odd"), "products")
    found = search_terms(products, products.select(products.name.alias("term")))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
