"""Loading the raw input tables from a folder of Parquet files.

Each table holds raw lines of the exchange files exactly as the jobs
receive them: ``trades`` (daily trade files), ``index_ticks`` (daily index
level files), ``grouped_records`` (grouped-record result files),
``symbol_lists`` (symbol lists) and ``file_manifest`` (file lists).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trades", "index_ticks", "grouped_records", "symbol_lists", "file_manifest")

def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def trades(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trades")


def index_ticks(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "index_ticks")


def grouped_records(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "grouped_records")


def symbol_lists(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "symbol_lists")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "file_manifest")
