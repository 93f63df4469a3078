"""Benchmark passages in training documents, found by winnowing with DataFrame functions only.

A passage counts when ``span`` consecutive words of a benchmark item stand in a document. Of the
k-word runs inside such a span the one with the least hash is the span's fingerprint. Equal spans
have equal fingerprints, so no shared span is missed. Documents keep only the spans whose fingerprint
some item has; these few are joined with the items' spans on the fingerprint and all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import once, save

GRAM = 5
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 2000  # words of a document that are looked at together
FILTER_WORDS = 1 << 14  # 64-bit words of the fingerprint filter: 128 KB, however many items there are


def text_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of every run of as many words as a fingerprint of a span of ``size`` words takes."""
    gram = min(GRAM, size)
    return F.when(F.size(words) >= gram, F.transform(
        F.sequence(F.lit(1), F.size(words) - gram + 1), lambda i: F.xxhash64(F.slice(words, i, gram)))).otherwise(F.array().cast("array<long>"))


def spans_at(words: Column, grams: Column, starts: Column, size: int) -> Column:
    """The spans of ``size`` words at the given places (from 1), each with its fingerprint."""
    return F.transform(starts, lambda i: F.struct(
        F.lit(size).alias("size"), i.cast("long").alias("start"), F.array_min(F.slice(grams, i, size - min(GRAM, size) + 1)).alias("fingerprint"),
        F.array_join(F.slice(words, i, size), " ").alias("words")))


def item_spans(items: DataFrame, span: int) -> DataFrame:
    """(size, fingerprint, words, items): every distinct span of the items, with the ids of those that have it.

    An item of fewer words, but not none, is one span.
    """
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text_words(F.col("text")).alias("w"))
    sized = rows.filter(F.size("w") > 0).withColumn("size", F.least(F.size("w"), F.lit(span)))
    every = lambda size: once(gram_hashes(F.col("w"), size), lambda grams: spans_at(
        F.col("w"), grams, F.sequence(F.lit(1), F.size("w") - size + 1), size))
    found = F.coalesce(*(F.when(F.col("size") == size, every(size)) for size in range(1, span + 1)))
    spans = sized.select("item", F.explode(found).alias("s")).select("item", "s.*")
    return spans.groupBy("size", "fingerprint", "words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def slot(fingerprint: Column) -> tuple[Column, Column]:
    """Place of a fingerprint in the filter: the 64-bit word, and the bit in it."""
    return (F.shiftrightunsigned(fingerprint, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int"),
            fingerprint.bitwiseAND(F.lit(63)).cast("int"))


def fingerprint_filter(spans: DataFrame) -> Column:
    """The fingerprints as a bit set of fixed size. It lets through too many, never too few."""
    word, bit = slot(F.col("fingerprint"))
    filled = spans.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = spans.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("id")).join(filled, "id", "left")
    row = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
    bits = row.select(F.array_join(F.col("all.bits").cast("array<string>"), ",")).first()[0]
    return F.split(F.lit(bits), ",").cast("array<long>")  # becomes one constant of the plan


def document_spans(docs: DataFrame, sizes: list[int], known: Column) -> DataFrame:
    """(doc_id, k, first, n_words, spans), one row per piece of a document, one also for an empty one.

    first is the number of the piece's first word; spans are those whose fingerprint passes the filter.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("k"), text_words(F.col("text")).alias("w"))
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(PIECE)), lambda first: F.struct(
        first.cast("long").alias("first"), F.slice("w", first + 1, PIECE + max(sizes) - 1).alias("w")))
    rows = texts.select("doc_id", "k", F.explode(pieces).alias("p")).select("doc_id", "k", "p.first", "p.w")

    def passes(h: Column) -> Column:
        word, bit = slot(h)
        return F.call_function("shiftright", F.get(known, word), bit).bitwiseAND(F.lit(1).cast("long")) == 1

    def kept(size: int, words: Column) -> Column:
        """Only spans around a run of words that passes can have it as their fingerprint."""
        def around(grams: Column) -> Column:
            last = F.least(F.size(words) - size + 1, F.lit(PIECE))
            runs = F.array_compact(F.transform(grams, lambda h, i: F.when(passes(h), i + 1)))
            starts = F.flatten(F.transform(runs, lambda at: F.filter(
                F.sequence(at - (size - min(GRAM, size)), at), lambda i: (i > 0) & (i <= last))))
            return F.filter(spans_at(words, grams, F.array_distinct(starts), size), lambda s: passes(s["fingerprint"]))
        return once(gram_hashes(words, size), around)

    # Slices of an array that comes from another operator copy it whole each time; those of a new array don't.
    spans = once(F.transform("w", lambda word: word), lambda words: F.concat(*(kept(size, words) for size in sizes)))
    return rows.select("doc_id", "k", "first", F.least(F.size("w"), F.lit(PIECE)).cast("long").alias("n_words"), spans.alias("spans"))


def merged_spans(hits: DataFrame) -> DataFrame:
    """(doc_id, k, n_hit, spans, items): the words covered by a document's hits, and whose they are.

    spans are runs of such words, as first and last number.
    """
    order = Window.partitionBy("doc_id", "k").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    runs = (hits.withColumn("new", F.when(F.col("start") <= F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), 0).otherwise(1))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "k", "run").agg(F.min("start").alias("first"), (F.max(end) - 1).alias("last"), F.collect_set("items").alias("items")))
    return runs.groupBy("doc_id", "k").agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("n_hit"), F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))


def find_contamination(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Benchmark items whose passages stand in each document, and where.

    ``docs`` needs doc_id and text, ``items`` item_id and text, whatever else they have. Returns one
    row per document row: doc_id, n_words, n_hit (words inside any shared span), spans (runs of such
    words as first and last number, from 0) and items (sorted ids, as text, of the items with shared
    spans). Null and empty texts have no words and no hits. Items repeated with equal id count once;
    a null id counts as ''. Rows repeated with equal doc_id and text get equal results.
    """
    known = save(item_spans(items, span), "benchmark-spans")
    sizes = sorted(r.size for r in known.select("size").distinct().collect())  # at most ``span`` numbers
    pieces = save(document_spans(docs, sizes or [span], fingerprint_filter(known)), "document-spans")
    tried = pieces.select("doc_id", "k", "first", F.explode("spans").alias("s")).select(
        "doc_id", "k", "s.size", (F.col("first") + F.col("s.start") - 1).alias("start"), "s.fingerprint", "s.words")
    hits = tried.join(known, ["size", "fingerprint", "words"]).select("doc_id", "k", "size", "start", "items")
    # Rows repeated with equal id and text are counted, and told apart again at the end.
    rows = pieces.groupBy("doc_id", "k").agg(F.count_if(F.col("first") == 0).cast("int").alias("copies"), F.sum("n_words").alias("words"))
    found = merged_spans(hits).withColumnsRenamed({"doc_id": "d", "k": "key"})
    joined = rows.join(found, (F.col("k") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("d")), "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", (F.col("words") / F.col("copies")).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
