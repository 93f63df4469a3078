"""Cleaning of a document corpus for language-model training, from raw documents to packed sequences.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last return the columns of
``documents``; changed texts have their n_chars counted anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.lines import drop_repeated_lines
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.packing import pack_documents
from tillsight.llm.quality import learn_quality, quality_score
from tillsight.llm.repeats import cut_repeats, without
from tillsight.llm.store import save

REPEAT_BYTES = 200  # about 40 words


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The input rows (column ``row``) with another text."""
    changed = {"text": text, "n_chars": F.coalesce(F.char_length(text), F.lit(0)).cast("long")}
    return rows.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the quality labels accepts."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occur earlier in the corpus."""
    return with_text(drop_repeated_lines(docs), docs.columns, F.col("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a key of their own, as a doc_id can be missing, delivered twice or
    shared by different texts. Texts without words are copies only if their doc_id is equal too.
    """
    rows = save(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    classes = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("key"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("class"))
    places = rows.select("key", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("k")).join(classes, "key")
    wordless = F.when(F.col("class").isNull(), F.struct("doc_id", "k"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "k", "key"))["key"]
    kept = places.groupBy("class", wordless.alias("wordless")).agg(first.alias("key")).select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that also occur elsewhere."""
    rest = without(F.col("row.text").cast("binary"), F.col("spans"), whole_characters=True).cast("string")
    text = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(rest)
    return with_text(cut_repeats(docs, REPEAT_BYTES).drop("kept"), docs.columns, text)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in training sequences of a byte-level model."""
    return pack_documents(docs, F.octet_length("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("repeated-passage removal", distinct_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is kept as a table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
