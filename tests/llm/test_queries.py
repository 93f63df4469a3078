"""The packaged corpus queries on a folder of tables, against plain versions."""

import hashlib
import os
import re

from tillsight.llm import queries


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    spans = {}
    for item in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            spans.setdefault(tuple(w[i:i + 10]), set()).add(str(item.item_id))
    sizes = {len(span) for span in spans}
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc in docs:
        w, hit, items = words(doc.text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in spans:
                    hit |= set(range(i, i + size))
                    items |= spans[tuple(w[i:i + size])]
        r = found[doc.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    assert any(r.contaminated for r in found.values())


def test_encoded_documents(spark, data_dir):
    rows = queries.encoded_documents(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 200 and all(r.round_trip and r.n_pieces == len(r.ids) for r in rows)
