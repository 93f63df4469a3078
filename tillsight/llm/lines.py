"""Removal of repeated lines by winnowing, with DataFrame functions only.

Repeated runs of lines are found through few fingerprints: the smallest line hash of every window
of consecutive lines. A run as long as the window has its fingerprint wherever it occurs. Each
fingerprint is joined with its first place in the corpus, the match is extended line by line in
both directions, and the later run goes. Single lines, shorter runs, and runs whose fingerprint
first stands in other surroundings are then found among the lines that are left: of all equal
ones, the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.store import once, save

WINDOW = 4  # lines


def text_lines(text: Column) -> Column:
    """The lines of a text; null has none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, k, lines) per row: hash (same) and number (line) of every line that is not blank.

    k is a hash of the text.
    """
    lines = F.transform(text_lines(F.col("text")), lambda line, i: F.struct(F.trim(line).alias("text"), i.alias("line")))
    filled = F.transform(F.filter(lines, lambda line: line["text"] != ""),
                         lambda line: F.struct(F.xxhash64(line["text"]).alias("same"), line["line"].alias("line")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("k"), filled.alias("lines"))


def fingerprints(hashed: DataFrame, window: int) -> DataFrame:
    """(doc_id, k, n, same, around): the smallest line hash of every window, the last of equal ones.

    around holds the window - 1 lines on either side and the line itself; null beyond the text.
    """
    lines = F.col("lines")
    starts = F.sequence(F.lit(0), F.greatest(F.size(lines) - window, F.lit(0)))
    least = F.transform(starts, lambda i: -F.array_min(F.transform(
        F.slice(lines, i + 1, window), lambda line, j: F.struct(line["same"].alias("same"), (-(i + j)).alias("n"))))["n"])
    chosen = hashed.filter(F.size(lines) > 0).select("doc_id", "k", "lines", F.explode(F.array_distinct(least)).alias("n"))
    around = F.transform(F.sequence(F.col("n") - (window - 1), F.col("n") + (window - 1)), lambda i: F.get(lines, i))
    return chosen.select("doc_id", "k", "n", F.get(lines, F.col("n"))["same"].alias("same"), around.alias("around"))


def repeated_runs(hashed: DataFrame, window: int) -> DataFrame:
    """(doc_id, k, n, line) for the lines of runs that match the first place of their fingerprint."""
    marks = save(fingerprints(hashed, window), "line-fingerprints")
    place = F.struct("doc_id", "k", "n")
    first = (marks.groupBy("same").agg(F.min(F.struct("doc_id", "k", "n", "around")).alias("first"), F.max(place).alias("last"))
             .filter(F.struct("first.doc_id", "first.k", "first.n") != F.col("last"))
             .select("same", F.struct("first.doc_id", "first.k", "first.n").alias("first"), F.col("first.around").alias("before")))
    # Next to each other, fingerprints are less than a window apart, so extending that far covers the run.
    equal = lambda step: F.coalesce(F.get("around", step + (window - 1))["same"] == F.get("before", step + (window - 1))["same"], F.lit(False))
    steps = F.filter(F.sequence(F.lit(1 - window), F.lit(window - 1)), lambda step: F.forall(
        F.sequence(F.least(step, F.lit(0)), F.greatest(step, F.lit(0))), equal))
    matched = marks.join(first, "same").filter(place != F.col("first"))
    return (matched.select("doc_id", "k", F.explode(F.transform(steps, lambda step: F.struct(
        (F.col("n") + step).alias("n"), F.get("around", step + (window - 1))["line"].alias("line")))).alias("l"))
            .select("doc_id", "k", "l.n", "l.line").distinct())


def with_blanks(gone: Column) -> Column:
    """Numbers of the deleted lines (n, line), in order, and of the blank ones between two of them."""
    return once(gone, lambda all_: F.flatten(F.transform(all_, lambda at, i: F.when(
        (i > 0) & (F.get(all_, i - 1)["n"] == at["n"] - 1), F.sequence(F.get(all_, i - 1)["line"] + 1, at["line"])).otherwise(F.array(at["line"])))))


def repeated_lines(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, k, gone): numbers of the lines that repeat an earlier one, per text that has any."""
    hashed = save(hashed_lines(docs), "hashed-lines")
    runs = save(repeated_runs(hashed, window), "repeated-runs")
    lines = hashed.select("doc_id", "k", F.posexplode("lines").alias("n", "l")).select("doc_id", "k", "n", "l.same", "l.line")
    in_run = runs.select(F.col("doc_id").alias("d"), F.col("k").alias("key"), F.col("n").alias("at"))
    left = save(lines.join(in_run, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("k") == F.col("key")) & (F.col("n") == F.col("at")),
                           "left_anti"), "single-lines")
    place = F.struct("doc_id", "k", "line")
    first = (left.groupBy("same").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first <> last").select("same", "first"))
    later = left.join(first, "same").filter(place != F.col("first")).select("doc_id", "k", "n", "line")
    return (later.unionByName(runs).groupBy("doc_id", "k").agg(F.array_sort(F.collect_set(F.struct("n", "line"))).alias("gone"))
            .select("doc_id", "k", with_blanks(F.col("gone")).alias("gone")))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the lines that occur earlier.

    ``docs`` needs doc_id and text, whatever else it has. Earlier means a smaller doc_id (null
    first) or further up in the text; so every distinct line stays once. Lines are compared
    without outer spaces, and blank lines count for nothing, but go when the lines on both sides
    do. Returns one row per input row: row (the input row as a struct), n_lines, n_gone and kept
    (the remaining text, null if the text is). Rows repeated with equal doc_id and text are one
    document and keep the same lines. ``window`` sets how many lines share a fingerprint, not the result.
    """
    gone = repeated_lines(docs, window).select(F.col("doc_id").alias("d"), F.col("k").alias("key"), "gone")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("k"))
    joined = rows.join(gone, (F.col("k") == F.col("key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("d")), "left")
    lines = text_lines(F.col("row.text"))
    kept = once(lines, lambda all_: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col("gone")), lambda i: all_[i]), "\n"))
    return joined.select("row", F.size(lines).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_gone"),
                         F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("kept"))
