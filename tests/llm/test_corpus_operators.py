"""Corpus operators against brute force on small built rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm.fingerprints import combine, edit_fingerprints, fingerprints, packed
from tillsight.llm.licenses import PHRASES, scan_licenses
from tillsight.llm.lines import drop_repeated_lines, hashed_lines, repeated_runs
from tillsight.llm.lines import fingerprints as line_fingerprints
from tillsight.llm.near_duplicates import candidate_links, near_duplicates, sketch_documents
from tillsight.llm.neighbours import nearest_neighbours
from tillsight.llm.packing import pack_documents
from tillsight.llm.pieces import decode_ids, encode_documents, load_vocabulary, segment_words
from tillsight.llm.quality import learn_quality, quality_score
from tillsight.llm.repeats import cut_repeats, without
from tillsight.llm.urls import RULES, judge_urls

WORDS = "till stock sale price cart shift count basket été größe niño rate open close item scan ring void cash card".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with further columns whose names the operators use inside."""
    rows = [(first + i, t, 1, "x", [2], 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, k int, row string, spans array<int>, id int, part int")


def copies():
    base = prose(1, 120)
    words = base.split()
    texts = [None, "", "  \n ", "one two", "ONE two", "one", base, base.upper(), base]
    for i in range(40):  # copies with 0 to 13 changed words, so that classes form chains
        changed = list(words)
        for at in random.Random(i).sample(range(len(words)), i // 3):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    return texts + [prose(i, 60) for i in range(50, 70)] + ["x " * 5000, "x " * 5000]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def classes(texts, size, percent):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("block", [1000, 8])
def test_near_duplicates(spark, block):
    texts = copies()
    sets, group = classes(texts, 4, 80)
    rows = near_duplicates(table(spark, texts), 4, 80, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_template_pages_are_no_candidates(spark):
    """Pages with a third of their text in common share bands, but need no comparison of full sets."""
    template = prose(1, 60)
    texts = [f"{template} {prose(100 + i, 120)}" for i in range(400)] + [f"{template} {prose(100, 119)}"]
    sets = sketch_documents(table(spark, texts), 4)
    shared = sets.selectExpr("explode(bands) band").groupBy("band").count().filter("count > 1").count()
    assert shared > 32
    first, copy = sorted(r.set_key for r in sets.filter("doc_id in (0, 400)").collect())
    assert {tuple(sorted(link)) for link in candidate_links(sets, 80, 100).collect()} == {(first, copy)}


def repeated(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    gone = []
    for d in data:
        mark = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                mark[i:i + length] = True
        gone.append(mark)
    return data, gone


def test_repeats(spark):
    passage, other = prose(3, 30), prose(4, 9)
    texts = [None, "", "short", passage, f"{prose(5, 20)} {passage} {prose(6, 20)}", f"é{passage}ü", "a" * 700, f"{other}{prose(7, 9)}{other}",
             prose(8, 40), f"ë{passage[:80]} {prose(9, 5)}", prose(10, 50), prose(10, 50)]
    data, gone = repeated(texts, 64)
    rows = cut_repeats(table(spark, texts), 64).select("row.doc_id", "row.k", "spans", "kept").collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept = np.frombuffer(data[r.doc_id], np.uint8)[~gone[r.doc_id]].tobytes()
        assert bytes(r.kept) == kept and r.k == 1
        assert sum(s.end - s.start for s in r.spans) == gone[r.doc_id].sum()


def test_cut_characters(spark):
    text, spans = F.lit("aéb").cast("binary"), F.array(F.struct(F.lit(2).alias("start"), F.lit(4).alias("end")))
    assert spark.range(1).select(without(text, spans, True).cast("string")).first()[0] == "a"


def test_lines(spark):
    texts = ["menu\nhome\nfirst story", "menu\n\n home\nsecond story", "home\nmenu", None, "", "x\nx\nx\nx", "last\nmenu"]
    rows = drop_repeated_lines(table(spark, texts)).select("row.doc_id", "kept", "n_gone").collect()
    assert {r.doc_id: r.kept for r in rows} == {0: texts[0], 1: "second story", 2: "", 3: None, 4: "", 5: "x", 6: "last"}


def test_single_repeated_lines(spark):
    texts = ["one\nAll rights reserved\ntwo", "three\n\n All rights reserved\n\nfour", "\nfour\n\n\none\nfive\n"]
    rows = drop_repeated_lines(table(spark, texts)).select("row.doc_id", "kept", "n_lines", "n_gone").collect()
    assert {r.doc_id: r[1:] for r in rows} == {0: (texts[0], 3, 0), 1: ("three\n\n\nfour", 5, 1), 2: ("\nfive\n", 7, 4)}


def first_lines(texts):
    """What is left when the lines of all texts are read in order and known ones are skipped."""
    seen, rest = set(), []
    for text in texts:
        keep = []
        for line in text.split("\n"):
            if line.strip(" ") not in seen:
                keep.append(line)
                seen.add(line.strip(" "))
        rest.append("\n".join(keep))
    return rest


@pytest.mark.parametrize("window", [1, 4])
def test_runs_of_lines(spark, window):
    pick = random.Random(11)
    runs = [[f"run {i} line {j}" for j in range(pick.randrange(1, 12))] for i in range(12)]
    texts = []
    for i in range(60):
        parts = [f"own {i}"]
        for run in pick.choices(runs, k=3):
            at = pick.randrange(len(run))
            parts += run[at:] + pick.choices(["", f"own {i} {pick.random()}"], k=1) * pick.randrange(2)
        texts.append("\n".join(line for line in parts if line))
    rows = drop_repeated_lines(table(spark, texts).repartition(5), window).select("row.doc_id", "kept").collect()
    assert [text for _, text in sorted(rows)] == first_lines(texts)


def test_matches_extend_from_fingerprints(spark):
    story = [f"sentence {i}" for i in range(40)]
    texts = ["\n".join(["head", *story, "tail"]), "\n".join(["other head", *story[3:33], "other tail"]), "\n".join(["third", *story[:3]])]
    hashed = hashed_lines(table(spark, texts))
    assert line_fingerprints(hashed, 4).count() < 50
    found = sorted(repeated_runs(hashed, 4).filter("doc_id = 1").select("n", "line").collect())
    assert found == [(i, i) for i in range(1, 31)]


def one_at_a_time(sizes, capacities):
    """Capacities of the bins when pieces are placed singly, longest first."""
    pieces = sorted((min(64, n - at) for n in sizes if n for at in range(0, n, 64)), reverse=True)
    bins = []  # free room and capacity
    for i, piece in enumerate(pieces):
        fits = [b for b in bins if b[0] >= piece]
        if fits:
            best = min(fits)
        else:
            left = pieces[i:].count(piece)
            size = min((c for c in capacities if c >= piece), key=lambda c: (c / min(c // piece, left), -c))
            best = [size, size]
            bins.append(best)
        best[0] -= piece
    return sorted(min(c for c in capacities if c >= size - free) for free, size in bins)


def test_packing(spark):
    sizes = [None, 0, 1, 20, 64, 65, 200] + [random.Random(i).randrange(1, 60) for i in range(300)] + [33] * 100
    docs = spark.createDataFrame([(i, n, 0) for i, n in enumerate(sizes)], "doc_id long, size int, bin_id int")
    rows = pack_documents(docs, F.col("size"), (16, 32, 64)).collect()
    spans, bins = {}, {}
    for r in rows:
        spans.setdefault(r.doc_id, []).append((r.start, r.length))
        bins.setdefault((r.bin_id, r.capacity), []).append((r.bin_offset, r.length))
    for i, n in enumerate(sizes):
        assert sum(length for _, length in sorted(spans.get(i, []))) == (n or 0)
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), parts in bins.items():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= capacity and (capacity == 16 or ends[-1] > capacity // 2)
    assert sorted(capacity for _, capacity in bins) == one_at_a_time(sizes, (16, 32, 64))


def test_quality(spark):
    # Rejected texts are made up: shouting, symbols or one word over and over.
    bad = [prose(i, 30).upper() + "!!" if i % 3 == 0 else prose(i, 30).replace(" ", " ### ") if i % 3 == 1 else "sale " * (i + 5) for i in range(60)]
    texts = [t for pair in zip([prose(i, 40 + i) for i in range(100, 160)], bad) for t in pair] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(3, 1), (7, None), (None, 1)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((score[i] >= 0.5) == (i % 2 == 0) for i in range(60, 120))
    assert score[120] == score[121] == 0
    nothing = learn_quality(docs, labels.limit(0))
    assert docs.limit(1).select(quality_score(F.col("text"), nothing)).first()[0] == 0.5


def test_quality_is_learned_from_every_label(spark):
    n = 20_500
    docs = spark.range(n).selectExpr("id doc_id", "repeat(if(id % 2 = 0, 'some words ', 'SOLD! '), int(id % 7 + 1)) text")
    model = learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2 = 0) quality"))
    lengths = [np.log1p((i % 7 + 1) * (2 - i % 2)) for i in range(n)]
    assert model.mean[12] == pytest.approx(np.mean(lengths), abs=1e-9)
    assert docs.filter((quality_score(F.col("text"), model) >= 0.5) != (F.col("doc_id") % 2 == 0)).isEmpty()


def test_fingerprints(spark):
    import pyarrow as pa
    a, b, both, turned = packed(fingerprints(pa.array(["one two three", "é four", "one two three\né four", "é four\n\none two three"]))).to_pylist()
    assert both == turned == combine(a, b) and combine(both, b, -1) == a != b
    texts = [prose(i, 30) for i in range(20)] + ["é", None, "", prose(1, 500)]
    rows = {r.doc_id: r for r in edit_fingerprints(table(spark, texts, 5)).collect()}
    for i, text in enumerate(texts):
        text, after, r = text or "", texts[(i + 1) % len(texts)] or "", rows[i + 5]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited == 1) == (edited == text) == (r.fingerprint == r.edited_fingerprint)
    assert np.mean([r.near_edited - r.near_next for r in rows.values()][:20]) > 0.3


def test_pieces(spark):
    vocabulary = load_vocabulary()
    texts = [None, "", " ", "  two  blanks ", "line\n\n next\tTab", "▁ mark ▁▁", "日本語 été 🎉", prose(1, 50), "z" * 3000]
    encoded = encode_documents(table(spark, texts), vocabulary)
    rows = encoded.withColumn("back", decode_ids(F.col("ids"), vocabulary)).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    cost = {i: c for i, c in vocabulary.pieces.values()}

    def least(word):
        best = [0.0] + [np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = min((best[start] + vocabulary.pieces[word[start:end]][1] for start in range(end) if word[start:end] in vocabulary.pieces), default=np.inf)
        return best[-1]

    words = ["▁stock", "▁stockroom", "▁sto", "▁counting", "▁counter"]
    for word, ids in segment_words(words, vocabulary).items():
        assert sum(cost[i] for i in np.frombuffer(ids, np.int32)) == pytest.approx(least(word))


def test_licenses(spark):
    texts = [None, "", "MIT License", "the mit-license, MIT  license; Apache License 2.0", "Licensed under the GNU General Public License, version 3.",
             "permit license", "mit licenses", "smit license é", "Released under CC BY-NC 4.0 license", prose(1, 20)]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in PHRASES for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert rows[4].labels == "gpl,gpl-3.0" and len(rows[4].detections) == 1  # the notice holds the mention
    assert rows[8].labels == "cc-by-nc-4.0" and rows[9].score == 0


def test_joined_license_names(spark):
    names = {"GPLv2": "gpl-2.0", "GPLv3": "gpl-3.0", "LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0", "MPLv2": "mpl-2.0", "Apache2": "apache-2.0",
             "0BSD": "0bsd", "FreeBSD": "bsd-2-clause"}
    texts = [f"Licensed under the {name}" for name in names] + ["Permission to use, copy, modify, and/or distribute this software for any purpose"]
    rows = sorted(scan_licenses(table(spark, texts)).select("doc_id", "labels", "score").collect())
    assert [tuple(r[1:]) for r in rows] == [(label, 0.9) for label in names.values()] + [("isc", 1.0)]


def test_urls(spark):
    urls = [None, "", "no scheme", "http://a.com", "http://A.Com/x", "https://www.example.com/en/1?q", "https://m.example.com/en/#t", "ftp://b.net/es/", "b://net/fr/a/b",
            "http://b.net/esx", "http://notexample.com/en/", "http://spam-farm.org/", "http://x.org?u=http://a.com/", "http://com/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in judge_urls(pages, F.col("url")).collect():
        rest = (r.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host.lower(), path, max(fits)[1] if fits else None)
        assert r.verdict == (max(fits)[2] if fits else "block" if "spam" in host else "allow")


def test_neighbours(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(3000, 8)) + 5 * random_.normal(size=(30, 8))[np.arange(3000) % 30]
    vectors[100:400] = vectors[100]  # one vector many times
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8), (None, [1.0] * 8), (5, vectors[5].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query])**2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(distance) if i != query)[:10]
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        hits += len({i for _, i in true} & {i for _, i in found[query]})
    assert hits >= 0.9 * 300
    few = nearest_neighbours(rows.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    vocabulary = load_vocabulary()
    for result in (near_duplicates(none), cut_repeats(none), drop_repeated_lines(none), pack_documents(none, F.octet_length("text")),
                   edit_fingerprints(none), encode_documents(none, vocabulary), scan_licenses(none),
                   none.select(quality_score(F.col("text"), learn_quality(none, none.select("doc_id", F.lit(1).alias("quality")))))):
        assert result.count() == 0
    pages = none.select(F.col("text").alias("url"))
    assert judge_urls(pages, F.col("url")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.col("vec_id") == 0).count() == 0
