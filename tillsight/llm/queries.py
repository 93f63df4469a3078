"""The corpus operators over whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import find_contamination
from tillsight.llm.fingerprints import edit_fingerprints
from tillsight.llm.licenses import scan_licenses
from tillsight.llm.lines import drop_repeated_lines
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.neighbours import nearest_neighbours
from tillsight.llm.packing import pack_documents
from tillsight.llm.pieces import encode_documents, load_vocabulary
from tillsight.llm.quality import learn_quality, quality_score
from tillsight.llm.repeats import cut_repeats
from tillsight.llm.store import small_batches
from tillsight.llm.urls import judge_urls


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids and texts of the corpus."""
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document, before and after half of it is replaced."""
    return edit_fingerprints(documents(spark, sf_dir))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to the very same text."""
    encoded = encode_documents(documents(spark, sf_dir), load_vocabulary())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), F.col("exact").alias("round_trip"), "ids")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licenses(documents(spark, sf_dir))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, F.col("url")).drop("url")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into sequences of 2,048, 4,096 or 8,192 tokens of a byte-level model."""
    return pack_documents(documents(spark, sf_dir), F.octet_length("text"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur elsewhere too."""
    cut = cut_repeats(documents(spark, sf_dir), 400)
    length = F.octet_length(F.coalesce(F.col("row.text"), F.lit(""))).cast("long")
    return cut.select("row.doc_id", length.alias("n_bytes"), (length - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans",
                      F.col("kept").cast("string").alias("text"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near duplicates of each document: 4-word shingles, similarity of 0.8 or more."""
    return near_duplicates(documents(spark, sf_dir), shingle_words=4, percent=80)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines that occur earlier in the corpus."""
    return drop_repeated_lines(documents(spark, sf_dir)).select("row.doc_id", "n_lines", "n_gone", F.col("kept").alias("text"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items of which each document holds ten consecutive words."""
    found = find_contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
