"""Document quality scores learned from preference pairs.

A Bradley-Terry model: each document has a score, linear in features of its text, and the chance
that one document is preferred to another is the logistic function of their scores' difference.
The weights are fitted by logistic loss on feature differences between preferred and rejected
documents; the threshold is the quantile of the scores at the share of rejected ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.store import save
from tillsight.llm.words import text_chunks, word_hashes
from tillsight.operators.running import running

# Classes of bytes: 0 letters, 1 capitals, 2 digits, 3 blanks, 4 line ends, 5 sentence marks,
# 6 other symbols, 7 bytes of letters beyond ASCII.
CLASSES = np.full(256, 6, np.uint8)
for _class, _bytes in ((0, range(97, 123)), (1, range(65, 91)), (2, range(48, 58)), (3, (32, 9)), (4, (10, 13)),
                       (5, b".,;:'?-\"()"), (7, range(128, 256))):
    CLASSES[list(_bytes)] = _class
N_FEATURES = 14
CLIP = 8.0  # standard deviations a feature may lie from the mean


def text_features(column: pa.Array) -> np.ndarray:
    """(texts, N_FEATURES): shares of byte classes, repetition and length of every text."""
    out = np.zeros((len(column), N_FEATURES))
    for row, data, bounds in text_chunks(column):
        n = len(bounds) - 1
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(n), sizes)
        counts = np.bincount(text * 8 + CLASSES[data], minlength=8 * n).reshape(n, 8)
        words, first = word_hashes(data, bounds)
        n_words = np.diff(first)
        own = np.repeat(np.arange(n), n_words)
        again = np.zeros((2, n))
        for i in (1, 2):
            same = (words[i:] == words[:-i]) & (own[i:] == own[:-i])
            again[i - 1] = np.bincount(own[i:][same], minlength=n)
        part = out[row:row + n]
        part[:, :8] = counts / np.maximum(sizes, 1)[:, None]
        part[:, 8:10] = (again / np.maximum(n_words, 1)).T
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
        part[:, 10] = np.log1p(distinct) / np.log1p(np.maximum(n_words, 1))
        part[:, 11] = np.log1p(sizes / np.maximum(n_words, 1))
        part[:, 12] = np.log1p(n_words)
        part[:, 13] = counts[:, 1] / np.maximum(counts[:, 0] + counts[:, 1] + counts[:, 7], 1)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with the scaling and threshold they were fitted for."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -CLIP, CLIP) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.threshold, -30, 30)))


def matrix(column: pa.Array) -> np.ndarray:
    """(rows, N_FEATURES) of a column of feature arrays."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def pair_up(rows: DataFrame, n_good: int, n_bad: int, pairs: int) -> DataFrame:
    """Features of preferred and rejected documents in pairs, as (good, bad).

    Each document of the more frequent kind is in as many pairs as any other, and there are at least
    ``pairs`` of them unless all possible ones are fewer.
    """
    fewer, more = sorted((n_good, n_bad))
    times = min(fewer, -(-pairs // more))
    numbered = running(rows.withColumns({"place": F.xxhash64("id"), "one": F.lit(1)}), ["preferred"], ["place", "id", "features"],
                       "one", "n", F.shiftright("place", 50))
    often = F.col("preferred") == F.lit(n_good >= n_bad)
    many = (numbered.filter(often).select(F.col("features").alias("a"), "n", F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("turn"))
            .select("a", ((F.col("n") + F.col("turn")) % fewer).alias("n")))
    both = many.join(numbered.filter(~often).select(F.col("features").alias("b"), (F.col("n") % fewer).alias("n")), "n")
    return both.select(*(F.col(c).alias(kind) for c, kind in zip("ab" if n_good >= n_bad else "ba", ("good", "bad"))))


def fit_weights(pairs: DataFrame, scaled: Callable[[np.ndarray], np.ndarray], n: int, penalty: float = 1e-3) -> np.ndarray:
    """Newton steps on the penalised logistic loss; each task adds up slope and curvature of its pairs."""
    weights = np.zeros(N_FEATURES)
    for _ in range(30):
        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((N_FEATURES + 1, N_FEATURES))
            for batch in batches:
                difference = scaled(matrix(batch.column(0))) - scaled(matrix(batch.column(1)))
                chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
                total[0] -= (1 - chance) @ difference
                total[1:] += (difference * (chance * (1 - chance))[:, None]).T @ difference
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1).tolist()])], ["total"])

        total = sum(np.array(r.total) for r in pairs.mapInArrow(add_up, "total array<double>").collect()).reshape(-1, N_FEATURES) / n
        step = np.linalg.solve(total[1:] + penalty * np.eye(N_FEATURES), total[0] + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def value_at(values: DataFrame, rank: int, few: int = 50_000) -> float:
    """The value (column ``raw``) that ``rank`` others stand before in ascending order, found by counting in ever narrower ranges."""
    while True:
        low, high, n = values.agg(F.min("raw"), F.max("raw"), F.count("raw")).first()
        if low == high:
            return low
        if n <= few:
            return sorted(r.raw for r in values.collect())[rank]
        part = F.least(F.floor((F.col("raw") - low) / (high - low) * 1000), F.lit(999))
        for found, size in sorted(values.groupBy(part.alias("part")).count().collect()):
            if rank < size:
                break
            rank -= size
        values = values.filter(part == found)


def learn_quality(docs: DataFrame, labels: DataFrame, pairs: int = 50_000) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has doc_id and quality (1 preferred, 0 rejected). Null labels and documents with
    contradicting labels are left out. Without one of the two kinds there is no preference to learn,
    and every score is 0.5. Only sums over the documents reach the Spark driver.
    """
    chosen = (labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
              .filter("quality = most and id is not null").select("id", (F.col("quality") == 1).alias("preferred")))
    features = F.arrow_udf(lambda text: pa.array(text_features(text).tolist(), pa.list_(pa.float64())), "array<double>")
    # Features are joined with the labels, as they are far smaller than the texts.
    rows = save(docs.select(F.col("doc_id").cast("long").alias("id"), features("text").alias("features")).join(chosen, "id"), "quality-features")
    each = [F.get("features", F.lit(i)) for i in range(N_FEATURES)]
    n, n_good, *moments = rows.agg(F.count("*"), F.count_if("preferred"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if n_good in (0, n):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    mean, spread = np.array(moments[:N_FEATURES]), np.array(moments[N_FEATURES:]) + 1e-3
    scaled = lambda values: np.clip((values - mean) / spread, -CLIP, CLIP)
    n_bad = n - n_good
    more = max(n_good, n_bad)
    weights = fit_weights(save(pair_up(rows, n_good, n_bad, pairs), "quality-pairs"), scaled, more * min(n - more, -(-pairs // more)))
    model = QualityModel(mean, spread, weights, 0.0)
    raw = save(rows.select(F.arrow_udf(lambda column: pa.array(model.raw(matrix(column))), "double")("features").alias("raw")), "quality-raw")
    # Between the last rejected and the first accepted.
    return QualityModel(mean, spread, weights, (value_at(raw, n_bad - 1) + value_at(raw, n_bad)) / 2)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column, from 0 to 1. Null and empty texts score 0."""

    def score(column: pa.Array) -> pa.Array:
        features = text_features(column)
        return pa.array(np.where(features[:, 12] > 0, model.scores(features), 0.0))

    return F.arrow_udf(score, "double")(text)
