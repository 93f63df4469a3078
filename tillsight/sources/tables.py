"""Readers for the shop tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a file or a folder of part files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table at ``path`` with its declared schema (no schema inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name), name)
