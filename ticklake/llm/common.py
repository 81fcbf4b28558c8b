"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import fresh_subdir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and read again.

    This cuts the lineage: a lost executor costs no more than a read.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def by_size(items: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive lists of items with about ``limit`` characters each; a longer item is alone."""
    group: list[str] = []
    size = 0
    for item in items:
        if group and size + len(item) > limit:
            yield group
            group, size = [], 0
        group.append(item)
        size += len(item)
    if group:
        yield group
