"""Catalogue requests: create, update (patch) and deactivate products, in time order.

Field rules of an update: a field absent from ``present`` is unchanged; barcode and name set to
null or '' are unchanged; description, category and unit set to null are unchanged ('' is
set); prices and minimum stock set to null become 0; is_active set to null becomes false.

The only rule coupling requests is barcode uniqueness: a request fails when its barcode is held
by another product at that moment, and who holds a barcode depends on earlier requests. These
barcode claims are resolved in rounds (:func:`resolve_barcode_claims`); all other checks depend
on the request alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import trim_ws
from tillsight.operators.running import hour_bucket, running
from tillsight.session import settled

DEC = "decimal(12,2)"
TEXT_KEEP_EMPTY = ["description", "category", "unit"]
NUMBERS = ["buying_price", "selling_price", "minimum_stock"]
PRODUCT_COLS = ["id", "barcode", "name", "description", "buying_price", "selling_price", "quantity",
                "minimum_stock", "category", "unit", "is_active", "created_by", "created_at", "updated_at"]


def _has(field: str):
    return F.array_contains(F.col("present"), field)


def _order_key():
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _claims_decided(events: DataFrame) -> DataFrame:
    """(claim_id, state) of the open claims that one round can decide.

    ``events``: applied ('A') and open ('U') claims, initial holders included. A product surely
    holds a barcode from an applied claim to its next claim, and may hold it from any claim to its
    next applied one. A claim fails when another product surely holds its barcode then, and
    applies when no other may. Holders are counted as running sums of +1 and -1, over the barcode
    and over the product's own claims to it; the difference is held by others.
    """
    sure = F.col("state") == "A"
    back = (events.withColumn("_back", -F.unix_micros("requested_at")).withColumn("_back_id", -F.col("request_id"))
            .withColumn("_any", F.struct("requested_at", "request_id"))
            .withColumn("_applied", F.when(sure, F.col("_any"))))
    held = running(back, ["product_id"], ["_back", "_back_id"], ["_any", "_applied"], ["_next", "_next_applied"],
                   F.floor(F.col("_back") / F.lit(3_600_000_000)), how="min", inclusive=False)

    def step(at: str, surely, maybe):
        return F.struct(F.col(f"{at}requested_at").alias("requested_at"), F.col(f"{at}request_id").alias("request_id"),
                        F.lit(1).alias("kind"), surely.alias("surely"), maybe.alias("maybe"))

    one = F.when(sure, 1).otherwise(0)
    question = F.struct("requested_at", "request_id", F.lit(0).alias("kind"), F.lit(0).alias("surely"),
                        F.lit(0).alias("maybe"))
    steps = F.array(F.when(~sure, question), step("", one, F.lit(1)),
                    F.when(F.col("_next").isNotNull(), step("_next.", -one, F.lit(0))),
                    F.when(F.col("_next_applied").isNotNull(), step("_next_applied.", F.lit(0), F.lit(-1))))
    line = settled(held.select("claim_id", "product_id", "barcode", F.explode(F.array_compact(steps)).alias("s"))
                   .select("claim_id", "product_id", "barcode", "s.*"))
    order, bucket = ["requested_at", "request_id", "kind"], hour_bucket("requested_at")
    line = running(line, ["barcode"], order, ["surely", "maybe"], ["_sure_all", "_maybe_all"], bucket,
                   inclusive=False)
    line = running(line, ["barcode", "product_id"], order, ["surely", "maybe"], ["_sure_own", "_maybe_own"], bucket,
                   inclusive=False)
    others = {k: F.coalesce(f"_{k}_all", F.lit(0)) - F.coalesce(f"_{k}_own", F.lit(0)) for k in ("sure", "maybe")}
    return (line.filter(F.col("kind") == 0)
            .select("claim_id", F.when(others["sure"] > 0, "R").when(others["maybe"] == 0, "A").alias("_new"))
            .filter(F.col("_new").isNotNull()))


def resolve_barcode_claims(holders: DataFrame, claims: DataFrame) -> DataFrame:
    """Which barcode claims succeed when a claim fails if another product holds its barcode.

    ``holders``: (product_id, barcode) before any claim. ``claims``: (claim_id, product_id,
    barcode, t, ok) with ``t`` a sortable key and ``ok`` false for claims failing on their own.
    A product holds the barcode of its latest successful claim, or its initial one. Returns
    (claim_id, applied). Each round decides every claim whose possible conflicts are all
    settled; the earliest open claim always is, so the rounds end.
    """
    # A barcode that one product alone holds or asks for is never refused.
    wanted = holders.select("product_id", "barcode").unionByName(claims.filter("ok").select("product_id", "barcode"))
    contested = (wanted.groupBy("barcode").agg(F.min("product_id").alias("a"), F.max("product_id").alias("b"))
                 .filter("a <> b").select("barcode", F.lit(True).alias("contested")))
    state = F.when(~F.col("ok"), "R").when(F.col("contested"), "U").otherwise("A")
    c = settled(claims.join(contested, "barcode", "left").select(
        "claim_id", "product_id", "barcode", "t.requested_at", "t.request_id", state.alias("state")))
    if c.filter("state = 'U'").isEmpty():
        return c.select("claim_id", (F.col("state") == "A").alias("applied"))
    # Initial holders sort before every claim; only those of claimed barcodes matter.
    init = settled(holders.join(c.select("barcode").distinct(), "barcode", "left_semi").select(
        F.lit(None).cast("bigint").alias("claim_id"), "product_id", "barcode",
        F.lit(dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)).alias("requested_at"),
        F.lit(-(2 ** 62)).cast("bigint").alias("request_id"), F.lit("A").alias("state")))
    while c.filter(F.col("state") == "U").limit(1).count():
        decided = _claims_decided(init.unionByName(c.filter(F.col("state") != "R")))
        c = settled(c.join(decided, "claim_id", "left").withColumn("state", F.coalesce("_new", "state"))
                        .drop("_new"))
    return c.select("claim_id", (F.col("state") == "A").alias("applied"))


def _update_sets(field: str):
    """(sets, value) of an update request for one field, by the update rules."""
    v = F.col(field)
    if field in ("barcode", "name"):
        return _has(field) & v.isNotNull() & (v != ""), v
    if field in TEXT_KEEP_EMPTY:
        return _has(field) & v.isNotNull(), v
    if field in NUMBERS:
        return _has(field), F.coalesce(v, F.lit(0).cast(DEC if "price" in field else "int"))
    if field == "is_active":
        return _has(field), F.coalesce(v, F.lit(False))
    raise ValueError(field)


PATCH_FIELDS = ["barcode", "name", "description", "category", "unit", "buying_price", "selling_price",
                "minimum_stock", "is_active"]


def _negative(fields):
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.col(f) < 0, F.lit(False))
    return cond


def _fold(products: DataFrame, applied: DataFrame) -> DataFrame:
    """Catalogue after the applied update-style requests (latest setting request per field wins)."""
    aggs = []
    for f in PATCH_FIELDS:
        sets, value = _update_sets(f)
        aggs.append(F.max(F.when(sets, F.struct(_order_key().alias("k"), value.alias("v")))).alias(f"_{f}"))
    aggs.append(F.max("requested_at").alias("_updated_at"))
    changes = applied.groupBy(F.col("product_id").alias("id")).agg(*aggs)
    j = products.join(changes, "id", "left")
    cols = []
    for c in PRODUCT_COLS:
        if c in PATCH_FIELDS:
            cols.append(F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_updated_at", "updated_at").alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


@dataclass
class RequestResult:
    requests: DataFrame    # request_id, op, product_id, status, reason, ...
    products: DataFrame    # catalogue after the requests
    created: DataFrame     # new product rows
    movements: DataFrame   # opening stock movements of created products
    audit: DataFrame       # CREATE_PRODUCT / DEACTIVATE_PRODUCT audit rows
    edits: DataFrame       # applied updates and deactivations, the latter as updates of is_active


def _create_values(base_id: int):
    trimmed_barcode, trimmed_name = trim_ws(F.col("barcode")), trim_ws(F.col("name"))
    ms = F.col("minimum_stock")
    unit = F.col("unit")
    return {
        "id": F.lit(base_id) + F.col("request_id"),
        "barcode": trimmed_barcode,
        "name": trimmed_name,
        "description": F.when(F.col("description") != "", F.col("description")),
        "buying_price": F.coalesce("buying_price", F.lit(0).cast(DEC)),
        "selling_price": F.coalesce("selling_price", F.lit(0).cast(DEC)),
        "quantity": F.coalesce("quantity", F.lit(0)),
        "minimum_stock": F.when(ms.isNull() | (ms == 0), F.lit(5)).otherwise(ms),
        "category": F.when(F.col("category") != "", F.col("category")),
        "unit": F.when(unit.isNull() | (unit == ""), F.lit("piece")).otherwise(unit),
        "is_active": F.lit(True),
        "created_by": F.col("user_id"),
        "created_at": F.col("requested_at"),
        "updated_at": F.col("requested_at"),
    }


def new_id_base(products: DataFrame, requests: DataFrame, named: DataFrame) -> int:
    """The number that, with a request's id added, gives a new product an id that nobody has or names.

    Ids above the greatest product's are cut into ranges as wide as the request ids; the first range
    without any id of ``named`` (product_id) is taken.
    """
    top = products.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    width = (requests.agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0] or 0) + 1
    ranges = named.filter(F.col("product_id") > top).select(((F.col("product_id") - top - 1) / width).cast("long").alias("range")).distinct()
    after = ranges.select((F.col("range") + 1).alias("range")).unionByName(ranges.sparkSession.range(1).select(F.col("id").alias("range")))
    return top + width * after.join(ranges, "range", "left_anti").agg(F.min("range")).first()[0]


def catalogue_at(asks: DataFrame, edits: DataFrame, products: DataFrame, fields: list[str]) -> DataFrame:
    """``asks`` (product_id, at and whatever else) with product fields as the edits before that time had left them.

    An edit at the very time counts. Fields of unknown products are null.
    """
    given = {f: _update_sets(f) for f in fields}
    steps = edits.select("product_id", F.col("requested_at").alias("at"), F.lit(0).alias("_kind"), *[
        F.when(sets, F.struct(_order_key().alias("k"), value.alias("v"))).alias(f"_{f}") for f, (sets, value) in given.items()])
    asked = asks.select("product_id", "at", F.lit(1).alias("_kind"), F.struct("*").alias("_ask"))
    both = running(settled(steps.unionByName(asked, allowMissingColumns=True)), ["product_id"], ["at", "_kind"], [f"_{f}" for f in fields],
                   [f"_last_{f}" for f in fields], hour_bucket("at"), how="max")
    stored = products.select(F.col("id").alias("product_id"), *[F.col(f).alias(f"_now_{f}") for f in fields])
    return both.filter("_kind = 1").join(stored, "product_id", "left").select("_ask.*", *[
        F.when(F.col(f"_last_{f}").isNotNull(), F.col(f"_last_{f}.v")).otherwise(F.col(f"_now_{f}")).alias(f) for f in fields])


def apply_requests(requests: DataFrame, products: DataFrame, ops=("create", "update", "deactivate"),
                   movements: DataFrame | None = None, audit: DataFrame | None = None,
                   named: DataFrame | None = None) -> RequestResult:
    """Apply the catalogue requests of the given ops in time order, each seeing earlier ones.

    ``named`` has product ids (product_id) that new products must not get, besides those requests name.
    """
    r = requests.filter(F.col("op").isin(*ops))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    r = r.join(known, "product_id", "left")
    asked = requests.select("product_id")
    base_id = new_id_base(products, requests, asked if named is None else asked.unionByName(named.select("product_id"))) if "create" in ops else 0
    is_create, is_update = F.col("op") == "create", F.col("op") == "update"
    missing = F.col("barcode").isNull() | (F.col("barcode") == "") | F.col("name").isNull() | (F.col("name") == "")
    create_reason = (F.when(missing, "missing_field")
                     .when(_negative(["buying_price", "selling_price", "quantity", "minimum_stock"]), "negative_value"))
    # Negative values only count for fields the update carries.
    neg_present = F.lit(False)
    for f in NUMBERS:
        neg_present = neg_present | (_has(f) & F.coalesce(F.col(f) < 0, F.lit(False)))
    update_reason = F.when(F.col("_known").isNull(), "not_found").when(neg_present, "negative_value")
    deact_reason = F.when(F.col("_known").isNull(), "not_found")
    reason = F.when(is_create, create_reason).when(is_update, update_reason).otherwise(deact_reason)
    r = r.withColumn("_reason", reason).withColumn("_pid", F.when(is_create, F.lit(base_id) + F.col("request_id"))
                                                   .otherwise(F.col("product_id")))
    sets_barcode = is_create | (is_update & _has("barcode") & F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    claim_code = F.when(is_create, trim_ws(F.col("barcode"))).otherwise(F.col("barcode"))
    r = settled(r)
    claims = r.filter(sets_barcode).select(
        F.col("request_id").alias("claim_id"), F.col("_pid").alias("product_id"), claim_code.alias("barcode"),
        _order_key().alias("t"), F.col("_reason").isNull().alias("ok"))
    holders = products.select(F.col("id").alias("product_id"), "barcode")
    verdict = resolve_barcode_claims(holders, claims)
    r = r.join(verdict.withColumnRenamed("claim_id", "request_id"), "request_id", "left")
    dup = F.when(is_create, "duplicate_barcode").otherwise("barcode_taken")
    final_reason = F.coalesce("_reason", F.when(F.col("applied") == F.lit(False), dup))
    r = settled(r.withColumn("reason", final_reason).withColumn("ok", F.col("reason").isNull()))
    vals = _create_values(base_id)
    created = r.filter(is_create & F.col("ok")).select(*[vals[c].alias(c) for c in PRODUCT_COLS])
    # A deactivation is an edit that carries only is_active = false.
    deact = F.col("op") == "deactivate"
    edits = r.filter((~is_create) & F.col("ok")).select(
        "request_id", "product_id", "requested_at",
        F.when(deact, F.array(F.lit("is_active"))).otherwise(F.col("present")).alias("present"),
        *[F.col(f) for f in PATCH_FIELDS if f != "is_active"],
        F.when(deact, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"))
    catalogue = _fold(products.unionByName(created), edits)
    # The product's name when the request ran: the latest one given before it, else the stored one.
    sets_name, new_name = _update_sets("name")
    given = F.when(is_create, vals["name"]).when(is_update & sets_name, new_name)
    names = r.select("request_id", "_pid", "requested_at", F.when(
        F.col("ok") & given.isNotNull(), F.struct(_order_key().alias("t"), given.alias("name"))).alias("_given"))
    names = running(names, ["_pid"], ["requested_at", "request_id"], "_given", "_named", hour_bucket("requested_at"),
                    how="max")
    stored = products.select(F.col("id").alias("_pid"), F.col("name").alias("_stored"))
    names = names.join(stored, "_pid", "left").select("request_id", F.coalesce("_named.name", "_stored").alias("_name"))
    r = r.join(names, "request_id")
    max_move = 0 if movements is None else (movements.agg(F.max("id")).first()[0] or 0)
    max_audit = 0 if audit is None else (audit.agg(F.max("id")).first()[0] or 0)
    opening = created.filter(F.col("quantity") > 0).select(
        (F.lit(max_move) + F.col("id") - F.lit(base_id)).alias("id"), F.col("id").alias("product_id"),
        F.col("created_by").alias("user_id"), F.lit("opening").alias("movement_type"), "quantity",
        F.lit(0).alias("quantity_before"), F.col("quantity").alias("quantity_after"),
        F.lit(None).cast("string").alias("reference"), F.lit("Opening stock").alias("notes"), "created_at")
    audited = r.filter(F.col("ok") & F.col("op").isin("create", "deactivate")).select(
        (F.lit(max_audit) + F.col("request_id")).alias("id"), "user_id",
        F.when(is_create, "CREATE_PRODUCT").otherwise("DEACTIVATE_PRODUCT").alias("action"),
        F.lit("product").alias("entity_type"), F.col("_pid").alias("entity_id"),
        F.concat(F.when(is_create, F.lit("Created product ")).otherwise(F.lit("Deactivated product ")),
                 F.col("_name")).alias("description"),
        F.lit(None).cast("string").alias("ip_address"), F.col("requested_at").alias("created_at"))
    return RequestResult(r, catalogue, created, opening, audited, edits)


def patch_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue after all update requests, one row per product."""
    res = apply_requests(requests, products, ops=("update",))
    return res.products.select("id", "barcode", "name", "description", "buying_price", "selling_price",
                               "quantity", "minimum_stock", "category", "unit", "is_active", "updated_at")


def creation_outcomes(result: RequestResult) -> DataFrame:
    """One row per creation request, with the new product's values when created."""
    vals = _create_values(0)
    ok = F.col("ok")
    return result.requests.filter(F.col("op") == "create").select(
        "request_id", F.coalesce(F.col("reason"), F.lit("created")).alias("status"),
        *[F.when(ok, vals[c]).alias(c) for c in ("barcode", "name", "buying_price", "selling_price", "quantity",
                                                 "minimum_stock", "unit", "category")],
        F.when(ok, F.col("requested_at")).alias("created_at"))


def deactivation_outcomes(result: RequestResult) -> DataFrame:
    """One row per deactivation request, with the product's name."""
    ok = F.col("ok")
    return result.requests.filter(F.col("op") == "deactivate").select(
        "request_id", "product_id", F.when(ok, "deactivated").otherwise("not_found").alias("status"),
        F.when(ok, F.col("_name")).alias("name"))


def create_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of every creation request when only those are applied."""
    return creation_outcomes(apply_requests(requests, products, ops=("create",)))


def deactivate_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of every deactivation request when only those are applied."""
    return deactivation_outcomes(apply_requests(requests, products, ops=("deactivate",)))
