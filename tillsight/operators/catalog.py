"""Catalogue queries: the sellable list, till search and scan lookups, stock value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import trim_ws


def active_products(products: DataFrame) -> DataFrame:
    """Every product flagged active, values as stored."""
    return products.filter(F.col("is_active")).select(
        "id", "barcode", "name", "selling_price", "quantity", "minimum_stock", "category", "unit")


def product_catalog(products: DataFrame) -> DataFrame:
    """The whole catalogue, active and inactive, newest first."""
    return products.select(
        "id", "barcode", "name", "description", "buying_price", "selling_price", "quantity",
        "minimum_stock", "category", "unit", "is_active", "created_at", "updated_at"
    ).orderBy(F.desc("created_at"), F.desc("id"))


def product_search(products: DataFrame, q: str, limit: int = 30) -> DataFrame:
    """Active products whose barcode or name matches '%q%' ignoring case, first 30 by name.

    '%' and '_' typed into q remain LIKE wildcards, as in the till's search box.
    """
    text = (q or "").strip()
    cols = ["id", "barcode", "name", "selling_price", "quantity", "category", "unit"]
    if not text:
        return products.select(*cols).limit(0)
    pattern = f"%{text}%".lower()
    hit = F.lower(F.col("barcode")).like(pattern) | F.lower(F.col("name")).like(pattern)
    return (products.filter(F.col("is_active") & hit).select(*cols)
            .orderBy("name", "id").limit(limit))


def _grams(texts: Column, whole_parts: bool) -> Column:
    """Distinct runs of up to three characters of an array of texts; with ``whole_parts`` only the longest of each text."""
    def runs(text: Column) -> Column:
        sizes = F.array(F.least(F.length(text), F.lit(3))) if whole_parts else F.sequence(F.lit(0), F.least(F.length(text), F.lit(3)))
        return F.flatten(F.transform(sizes, lambda n: F.transform(
            F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))))
    return F.array_distinct(F.flatten(F.transform(texts, runs)))


def search_terms(products: DataFrame, terms: DataFrame, limit: int = 30) -> DataFrame:
    """The search box for a whole table of typed texts (``term``): the first ``limit`` products by name of each.

    Every term is looked up by its rarest run of three characters (fewer if it has no longer one), and
    only the products with that run are compared with it. '%' and '_' are wildcards; a backslash is
    itself. Terms count once, without edge white space; blank ones find nothing.

    The list of runs is many times larger than the catalogue from which Spark estimates its size, so
    the joins name their method: it is never sent whole to the driver and every executor.
    """
    active = products.filter("is_active").select("id", "name", F.lower("name").alias("_name"), F.lower(F.coalesce("barcode", F.lit(""))).alias("_code"))
    index = active.select("*", F.explode(_grams(F.array("_name", "_code"), False)).alias("gram"))
    held = index.groupBy("gram").agg(F.count("*").alias("n"))
    asked = terms.select(trim_ws(F.col("term")).alias("term")).filter(F.col("term") != "").distinct()
    parts = F.split(F.lower("term"), "[%_]")
    rarest = (asked.select("term", F.explode(_grams(parts, True)).alias("gram")).join(held.hint("merge"), "gram", "left")
              .groupBy("term").agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")))
    pattern = F.concat(F.lit("%"), F.replace(F.lower("term"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    hits = rarest.join(index.hint("merge"), "gram").withColumn("_pattern", pattern).filter(F.like("_name", F.col("_pattern")) | F.like("_code", F.col("_pattern")))
    place = F.row_number().over(Window.partitionBy("term").orderBy("name", "id"))
    return hits.withColumn("place", place).filter(F.col("place") <= limit).select("term", "place", F.col("id").alias("product_id"), "name")


def barcode_lookup(products: DataFrame, code: str) -> DataFrame:
    """The active product whose stored barcode equals the trimmed code (lowest id wins)."""
    text = (code or "").strip()
    cols = ["id", "barcode", "name", "description", "selling_price", "quantity", "minimum_stock",
            "category", "unit"]
    found = products.filter(F.col("is_active") & (F.col("barcode") == F.lit(text))) if text else \
        products.limit(0)
    return (found.select(*cols, (F.col("quantity") > 0).alias("in_stock"))
            .orderBy("id").limit(1))


def scanned_codes(carts: DataFrame) -> DataFrame:
    """One row per element of every cart's line list, with its 1-based position."""
    return carts.select("cart_id", F.posexplode("lines").alias("pos", "item")).select(
        "cart_id", (F.col("pos") + 1).cast("int").alias("line"), "item")


def barcode_status(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of every barcode scanned into a cart: missing, not_found, out_of_stock or ok.

    Active products are reduced to one row per barcode (lowest id) before the join, so a
    barcode shared by several products cannot multiply scan rows.
    """
    scans = scanned_codes(carts).select("cart_id", "line", trim_ws(F.col("item.barcode")).alias("code"))
    by_code = (products.filter(F.col("is_active"))
               .groupBy(F.col("barcode").alias("code"))
               .agg(F.min("id").alias("product_id"), F.min_by("quantity", "id").alias("qty")))
    j = scans.join(by_code, "code", "left")
    status = (F.when(F.col("code").isNull() | (F.col("code") == ""), "missing")
              .when(F.col("product_id").isNull(), "not_found")
              .when(F.col("qty") <= 0, "out_of_stock").otherwise("ok"))
    return j.select("cart_id", "line", "code",
                    F.when(F.col("code") != "", F.col("product_id")).alias("product_id"),
                    status.alias("status"))


def username_match(staff: DataFrame, name: str) -> DataFrame:
    """The staff row whose username equals ``name`` ignoring case (lowest id); no trimming."""
    return (staff.filter(F.lower(F.col("username")) == F.lower(F.lit(name or "")))
            .select("id", "username", "full_name", "role", "is_active").orderBy("id").limit(1))


def inventory_value(products: DataFrame) -> DataFrame:
    """Active stock valued at cost and at shelf price per stored category, plus a grand total.

    The total sums up the category rows, so there is one even without active products.
    """
    p = products.filter(F.col("is_active"))
    q = F.col("quantity").cast("decimal(10,0)")
    g = p.groupBy("category").agg(
        F.count("*").alias("products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum(q * F.col("buying_price")).cast("decimal(38,2)").alias("cost_value"),
        F.sum(q * F.col("selling_price")).cast("decimal(38,2)").alias("retail_value"),
        F.lit(False).alias("is_total"))
    total = g.agg(
        F.lit(None).cast("string").alias("category"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("products", "units")),
        *(F.sum(c).cast("decimal(38,2)").alias(c) for c in ("cost_value", "retail_value")),
        F.lit(True).alias("is_total"))
    g = g.unionByName(total)
    zero = F.lit(0).cast("decimal(38,2)")
    return g.select(
        "category", "is_total", "products", "units",
        F.coalesce("cost_value", zero).alias("cost_value"),
        F.coalesce("retail_value", zero).alias("retail_value"),
        (F.coalesce("retail_value", zero) - F.coalesce("cost_value", zero)).cast("decimal(38,2)")
        .alias("margin_value"))
