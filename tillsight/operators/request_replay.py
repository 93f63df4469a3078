"""The shop's three request logs replayed together on one product table.

Requests run in order of time; at equal times catalogue requests come first, then stock changes, then
carts, each by id. Catalogue requests don't depend on stock, so they are decided first and give every
other request the name, price and state its products had at its time. Stock changes and carts then
compete for stock in one line (:func:`tillsight.operators.stock_claims.first_come`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import carts as C
from tillsight.operators import products as P
from tillsight.operators import stock as S
from tillsight.operators.stock_claims import first_come
from tillsight.session import settled

CHANGE, CART = 1, 2  # places in line at equal times, after catalogue requests


@dataclass
class Replay:
    """Answers to all requests, and the records they leave."""
    requests: P.RequestResult    # catalogue requests
    changes: DataFrame           # stock changes with outcomes
    carts: DataFrame             # carts as the till is answered
    products: DataFrame          # the product table after all requests
    tables: dict[str, DataFrame]  # new receipts, receipt_lines, payments, stock_movements and audit_logs


def _highest(df: DataFrame, key: str) -> int:
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def _shifted(df: DataFrame, by: int) -> DataFrame:
    return df.withColumn("id", F.col("id") + F.lit(by))


def replay_requests(requests: DataFrame, changes: DataFrame, carts: DataFrame, products: DataFrame, old: dict[str, DataFrame],
                    named: DataFrame) -> Replay:
    """Apply catalogue requests, stock changes and carts as if one at a time.

    ``old`` has the receipts, receipt_lines, payments, stock_movements and audit_logs so far, whose ids
    new rows go on from. ``named``: product ids that new products must not get, whoever names them later.
    """
    catalogue = P.apply_requests(requests, products, movements=old["stock_movements"], audit=old["audit_logs"], named=named)
    edits = settled(catalogue.edits)

    # Stock changes, and carts' lines with what their products were like at the time.
    checked = P.catalogue_at(S.checked_changes(changes, products).drop("name").withColumn("at", F.col("created_at")), edits, products, ["name"])
    lines = C.priced_lines(C.clean_cart_lines(carts).filter("accepted"), products).drop("active", "price")
    lines = P.catalogue_at(lines.join(carts.select("cart_id", F.col("submitted_at").alias("at")), "cart_id"), edits, products,
                           ["name", "selling_price", "is_active"])
    lines = settled(lines.withColumnsRenamed({"selling_price": "price", "is_active": "active"}))
    alone = C.decide_carts(carts, lines.withColumn("stock", F.lit(None).cast("long")))
    able = alone.select("cart_id", (F.col("status") == "accepted").alias("able"))

    checked = settled(checked)
    claims = checked.filter("reason is null").select(
        F.lit(CHANGE).alias("kind"), F.col("change_id").alias("id"), "at", "product_id", F.col("quantity").cast("long").alias("change"),
        F.col("stock").cast("long").alias("stock"), F.lit(True).alias("able"))
    wanted = (lines.filter("active is not null").groupBy("cart_id", "at", "product_id")
              .agg((-F.min("demand")).alias("change"), F.min("stock").alias("stock")).join(able, "cart_id"))
    claims = claims.unionByName(wanted.select(F.lit(CART).alias("kind"), F.col("cart_id").alias("id"), "at", "product_id", "change", "stock", "able"))
    found = first_come(claims, ["kind", "id"])

    outcome = found.filter(F.col("kind") == CHANGE).select(F.col("id").alias("change_id"), "applied", "before")
    decided = settled(S.decided_changes(checked.join(outcome, "change_id", "left")))
    seen = found.filter(F.col("kind") == CART).select(F.col("id").alias("cart_id"), "product_id", F.col("before").alias("stock"))
    lines = settled(lines.drop("stock", "at").join(seen, ["cart_id", "product_id"], "left"))
    till = settled(C.decide_carts(carts, lines))
    served = till.filter("status = 'accepted'")

    # Records. Ids of movements and audit rows follow those of catalogue requests, then stock changes.
    new = C.sale_records(served, lines, old["receipts"], old["receipt_lines"], old["payments"], old["stock_movements"], old["audit_logs"])
    stock_rows = S.stock_change_records(decided, products, old["stock_movements"], old["audit_logs"])
    after_requests = _highest(requests, "request_id")
    after_changes = after_requests + _highest(changes, "change_id")
    for table, opening in (("stock_movements", catalogue.movements), ("audit_logs", catalogue.audit)):
        new[table] = opening.unionByName(_shifted(stock_rows[table], after_requests)).unionByName(_shifted(new[table], after_changes))

    # Stock and the time of the last applied request, over all three logs.
    moved = found.filter("applied").groupBy(F.col("product_id").alias("id")).agg(F.sum("change").alias("_sum"), F.max("at").alias("_moved"))
    edited = edits.groupBy(F.col("product_id").alias("id")).agg(F.max("requested_at").alias("_edited"))
    table = (catalogue.products.join(moved, "id", "left").join(edited, "id", "left")
             .withColumn("quantity", (F.col("quantity") + F.coalesce("_sum", F.lit(0))).cast("int"))
             .withColumn("updated_at", F.coalesce(F.greatest("_moved", "_edited"), "updated_at")).drop("_sum", "_moved", "_edited"))
    return Replay(catalogue, decided, C.cart_answers(till, new["receipts"]), table, new)


def replay_answers(replay: Replay) -> DataFrame:
    """source, request_id, applied, total (of a served cart) and the reason of a refusal, one row per request."""
    no_total = F.lit(None).cast(C.DEC)
    ok = F.col("status").isin("applied", "accepted")
    row = lambda source, key, applied, total, reason: [F.lit(source).alias("source"), F.col(key).alias("request_id"), applied.alias("applied"),
                                                       total.alias("total"), F.when(~applied, reason).alias("reason")]
    return (replay.requests.requests.select(*row("product_requests", "request_id", F.col("ok"), no_total, F.col("reason")))
            .unionByName(replay.changes.select(*row("stock_changes", "change_id", ok, no_total, F.col("status"))))
            .unionByName(replay.carts.select(*row("carts", "cart_id", ok, F.when(ok, F.col("total")), F.col("status")))))
