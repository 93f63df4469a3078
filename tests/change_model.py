"""Plain-Python, one-request-at-a-time models of the admin stock and catalogue requests."""

from decimal import Decimal

STOCK_TYPES = {"purchase", "return", "adjustment", "damage"}


def apply_stock(changes, products):
    stock = {p["id"]: p["quantity"] for p in products}
    out = {}
    for ch in sorted(changes, key=lambda c: (c["created_at"], c["change_id"])):
        typ = ch["movement_type"] if ch["movement_type"] not in (None, "") else "adjustment"
        pid, q = ch["product_id"], ch["quantity"]
        before = after = None
        if pid is None:
            status = "invalid_product"
        elif q is None or q == 0:
            status = "invalid_quantity"
        elif typ not in STOCK_TYPES:
            status = "invalid_type"
        elif pid not in stock:
            status = "not_found"
        elif stock[pid] + q < 0:
            status = "insufficient_stock"
        else:
            status = "applied"
            before = stock[pid]
            after = before + q
            stock[pid] = after
        out[ch["change_id"]] = (pid, typ, q, status, before, after)
    return out


NUMBERS = ("buying_price", "selling_price", "minimum_stock")


def apply_requests(requests, products, ops):
    prods = {p["id"]: dict(p) for p in products}
    existing = set(prods)
    base = max(existing) if existing else 0
    out = {}
    for rq in sorted((r for r in requests if r["op"] in ops), key=lambda r: (r["requested_at"], r["request_id"])):
        op, pid, present = rq["op"], rq["product_id"], set(rq["present"] or [])
        if op == "create":
            bc, nm = rq["barcode"], rq["name"]
            if bc in (None, "") or nm in (None, ""):
                out[rq["request_id"]] = "missing_field"
            elif any(rq[f] is not None and rq[f] < 0 for f in ("buying_price", "selling_price", "quantity",
                                                              "minimum_stock")):
                out[rq["request_id"]] = "negative_value"
            elif bc.strip(" ") in {p["barcode"] for p in prods.values()}:
                out[rq["request_id"]] = "duplicate_barcode"
            else:
                ms = rq["minimum_stock"]
                prods[base + rq["request_id"]] = {
                    "id": base + rq["request_id"], "barcode": bc.strip(" "), "name": nm.strip(" "),
                    "description": rq["description"] or None,
                    "buying_price": rq["buying_price"] if rq["buying_price"] is not None else Decimal("0.00"),
                    "selling_price": rq["selling_price"] if rq["selling_price"] is not None else Decimal("0.00"),
                    "quantity": rq["quantity"] or 0, "minimum_stock": 5 if not ms else ms,
                    "category": rq["category"] or None, "unit": rq["unit"] or "piece", "is_active": True,
                    "updated_at": rq["requested_at"]}
                out[rq["request_id"]] = "created"
        elif op == "update":
            if pid not in existing:
                out[rq["request_id"]] = "not_found"
                continue
            if any(f in present and rq[f] is not None and rq[f] < 0 for f in NUMBERS):
                out[rq["request_id"]] = "negative_value"
                continue
            new_bc = rq["barcode"] if "barcode" in present and rq["barcode"] not in (None, "") else None
            if new_bc is not None and any(k != pid and p["barcode"] == new_bc for k, p in prods.items()):
                out[rq["request_id"]] = "barcode_taken"
                continue
            p = prods[pid]
            for f in ("barcode", "name"):
                if f in present and rq[f] not in (None, ""):
                    p[f] = rq[f]
            for f in ("description", "category", "unit"):
                if f in present and rq[f] is not None:
                    p[f] = rq[f]
            for f in NUMBERS:
                if f in present:
                    p[f] = rq[f] if rq[f] is not None else (0 if f == "minimum_stock" else Decimal("0.00"))
            if "is_active" in present:
                p["is_active"] = bool(rq["is_active"]) if rq["is_active"] is not None else False
            p["updated_at"] = rq["requested_at"]
            out[rq["request_id"]] = "applied"
        else:
            if pid not in existing:
                out[rq["request_id"]] = "not_found"
                continue
            prods[pid]["is_active"] = False
            prods[pid]["updated_at"] = rq["requested_at"]
            out[rq["request_id"]] = "deactivated"
    return out, prods
