"""Benchmark passages against a plain search for every span of words."""

import random
import re

from tillsight.llm.decontamination import PIECE, find_contamination

WORDS = "till stock sale price cart shift count basket été größe open close item".split()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, span):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        w = words_of(item)
        size = min(span, len(w))
        spans = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in spans:
                hit |= set(range(at, at + size))
                found.add(str(name))
    return len(words), hit, sorted(found)


def test_passages(spark):
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(n))
    items = [(i, prose(30)) for i in range(12)]
    items += [(20, "alone"), (21, "three short words"), (22, "seven words make one whole short item"), (23, None), (24, " .,"),
              (25, items[0][1]), (25, items[0][1]), (None, "an item without any id of its own has nine")]
    part = lambda i, a, b: " ".join(items[i][1].split()[a:b])
    texts = [None, "", " ?! ", "alone", "not ALONE, though", prose(40), prose(5) + " " + part(1, 3, 13) + " " + prose(5),
             part(2, 3, 12), part(3, 0, 30).upper(), part(4, 0, 15) + " " + part(4, 10, 30), "three, short; words! " * 3,
             "seven words make one whole short", "seven words make one whole short item",
             prose(PIECE - 5) + " " + part(5, 0, 12) + " " + prose(PIECE - 13) + " " + part(6, 8, 18), part(0, 5, 20),
             "an item without any id of its own has nine", "x " * 5000, part(7, 0, 10), part(7, 0, 10)]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)] + [(3, "alone", 1, "a"), (None, "alone", 1, "a")],
                                 "doc_id long, text string, size int, words string")
    table = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    rows = find_contamination(docs, table).collect()
    assert len(rows) == len(texts) + 2
    named = [("" if n is None else n, t) for n, t in items]
    for r in rows:
        n, hit, found = plain_search("alone" if r.doc_id is None else texts[r.doc_id], named, 10)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), found), r.doc_id
        assert {w for s in r.spans for w in range(s.first, s.last + 1)} == hit
        assert all(a.last + 1 < b.first for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()] == [(2, 0, [])]
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
