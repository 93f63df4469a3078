"""Licence detection in texts, with DataFrame functions only.

Rules are regular expressions over a text's words, in order of priority: a declared identifier
beats a notice ("licensed under the ..."), which beats a mere mention. A rule is tried only on
texts that hold its keyword. A detection inside a longer one of at least its priority is dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.store import once, save

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates lower-case words
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Label, keyword, name as a regular expression over words with one blank between them.
LICENSES = (
    ("mit", "mit", "mit(?: x11| expat)?"),
    ("mit-0", "attribution", "mit no attribution"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?1 1"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?v?3(?: 0)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license(?: version| v)? ?1 [23]"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-2.0", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? ?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? ?2 0"),
    ("cddl-1.0", "cddl", "cddl(?: version| v)? ?1 0"),
    ("cpl-1.0", "common", "common public license(?: version| v)? ?1 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version| v)? ?1 2"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "(?:zlib|zlib libpng)"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("bsl-1.0", "boost", "boost software license(?: version| v)? ?1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: version| v)? ?2 0"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2.0", "python", "python software foundation"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version| v)? ?1 1"),
    ("odbl-1.0", "database", "open database license(?: version| v)? ?1 0"),
    ("odc-by-1.0", "commons", "open data commons attribution(?: license)?(?: version| v)? ?1 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by-4.0", "creative", "creative commons attribution 4 0(?: international)?"),
    ("cc-by-sa-4.0", "creative", "creative commons attribution sharealike 4 0(?: international)?"),
    ("cc-by-nc-4.0", "creative", "creative commons attribution noncommercial 4 0(?: international)?"),
)
# Priority, confidence, and what stands around the name.
FORMS = (
    (1, 0.5, "(?:the )?{} licen[cs]e"),
    (1, 0.5, "licen[cs]e(?: is)?(?: the)? {}"),
    (2, 0.9, "(?:licensed|released|distributed|available|published|redistributed) under(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?"),
    (3, 1.0, "spdx licen[cs]e identifier {}(?: only| or later)?"),
)
# Passages that only the licence's own text has.
PASSAGES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)


def license_rules(spark: SparkSession) -> DataFrame:
    """(rule, label, keyword, priority, confidence, pattern) of every signature rule."""
    rules = [(label, keyword, priority, confidence, form.format(f"(?:{name})"))
             for priority, confidence, form in FORMS for label, keyword, name in LICENSES]
    rules += [(label, keyword, 3, 1.0, words) for label, keyword, words in PASSAGES]
    return spark.createDataFrame([(i, *r[:4], f" {r[4]}(?= )") for i, r in enumerate(rules)],
                                 "rule int, label string, keyword string, priority int, confidence double, pattern string")


def count_words(text: Column) -> Column:
    """Words of a text that has one blank before each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """Numbers of the words at which the phrase's words stand one after the other."""
    fits = lambda all_, i: reduce(and_, (F.get(all_, i + j) == word for j, word in enumerate(phrase)))
    return once(words, lambda all_: F.filter(F.sequence(F.lit(0), F.size(all_) - 1), lambda i: fits(all_, i)))


def detect_rules(texts: DataFrame) -> DataFrame:
    """(doc_id, k, label, confidence, low, high) of the detections that no other one contains.

    ``texts`` has doc_id, k and words (lower-case, a blank before and after each). low and high
    are the first word and the one after the last.
    """
    rules = license_rules(texts.sparkSession)
    # Anywhere in the text, also inside a word: GPLv3 and FreeBSD are names too.
    keywords = sorted({k for _, k, _ in LICENSES + PASSAGES})
    held = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(F.col("words"), k))
    tried = texts.withColumn("keyword", F.explode(held)).join(F.broadcast(rules), "keyword").filter(F.rlike("words", F.col("pattern")))
    # Text between matches and the matches themselves, in turn, give each match's place.
    between, matches = F.split("words", F.col("pattern")), F.regexp_extract_all("words", F.col("pattern"), F.lit(0))
    each = tried.select("doc_id", "k", "rule", "label", "priority", "confidence",
                        F.posexplode(F.arrays_zip(between.alias("gap"), matches.alias("match"))).alias("i", "part")).filter("part.match is not null")
    so_far = Window.partitionBy("doc_id", "k", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    size = count_words(F.col("part.match"))
    placed = each.withColumn("high", F.sum(count_words(F.col("part.gap")) + size).over(so_far)).withColumn("low", F.col("high") - size)
    before = (Window.partitionBy("doc_id", "k").orderBy("low", F.desc("high"), F.desc("priority"), "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    for level in (1, 2, 3):
        placed = placed.withColumn(f"reach{level}", F.max(F.when(F.col("priority") >= level, F.col("high"))).over(before))
    reach = F.when(F.col("priority") == 3, F.col("reach3")).when(F.col("priority") == 2, F.col("reach2")).otherwise(F.col("reach1"))
    return placed.filter(reach.isNull() | (reach < F.col("high"))).select("doc_id", "k", "label", "confidence", "low", "high")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every document.

    ``docs`` needs doc_id and text. Words are runs of letters, digits and non-ASCII characters,
    lower-cased. Returns one row per input row: doc_id, n_words, n_base (places of the phrases in
    PHRASES), first_word and last_word (numbers of the first words of the first and last such
    place), base_labels and labels (comma-joined; the latter with the rules' labels), score (the
    surest detection's confidence, 0 without any) and detections. Null and empty texts have no
    words. Rows repeated with equal doc_id and text get equal results.
    """
    lowered = F.lower("text")
    # One keyword of every rule and phrase, without which no text can have a detection.
    hint = reduce(or_, (F.contains(lowered, F.lit(part)) for part in ("licen", "permission", "redistribut", "unencumbered", "reserved", "released", "distributed", "available", "published")))
    plain = F.trim(F.regexp_replace(lowered, GAP, " "))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("k"), hint.alias("hint"), plain.alias("plain")).select(
        "doc_id", "k", F.when(F.col("plain") != "", F.size(F.split("plain", " "))).otherwise(0).cast("long").alias("n_words"),
        F.when(F.col("hint"), F.concat(F.lit(" "), "plain", F.lit(" "))).alias("words"))
    rows = save(rows, "license-words")
    words = F.split(F.trim("words"), " ")
    places = []
    for phrase, label in PHRASES:
        places.append(F.when(F.contains("words", F.lit(f" {phrase} ")), phrase_places(words, phrase.split()))
                      .otherwise(F.array().cast("array<int>")))
    texts = rows.filter("words is not null")
    base = (texts.select("doc_id", "k", *(p.alias(f"p{i}") for i, p in enumerate(places)))
            .select("doc_id", "k", F.concat(*(f"p{i}" for i in range(len(places)))).alias("at"),
                    F.array_compact(F.array(*(F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(PHRASES)))).alias("base"))
            .filter(F.size("at") > 0).dropDuplicates(["doc_id", "k"]))
    found = detect_rules(texts.dropDuplicates(["doc_id", "k"])).groupBy("doc_id", "k").agg(
        F.max("confidence").alias("confidence"), F.collect_set("label").alias("own"),
        F.array_sort(F.collect_list(F.struct("low", "high", "label"))).alias("detections"))
    found = found.withColumnsRenamed({"doc_id": "d2", "k": "k2"})
    both = base.join(found, (F.col("k") == F.col("k2")) & F.col("doc_id").eqNullSafe(F.col("d2")), "full").select(
        F.coalesce("doc_id", "d2").alias("d"), F.coalesce("k", "k2").alias("key"), "at", "base", "own", "confidence", "detections")
    none = F.array().cast("array<string>")
    joined = rows.drop("words").join(both, (F.col("k") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("d")), "left")
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base_labels, own = F.coalesce("base", none), F.coalesce("own", none)
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"), F.array_max("at").cast("long").alias("last_word"),
        named(base_labels).alias("base_labels"), named(F.concat(base_labels, own)).alias("labels"),
        F.greatest(F.coalesce("confidence", F.lit(0.0)), F.when(F.size("at") > 0, 0.5).otherwise(0.0)).alias("score"), "detections")
