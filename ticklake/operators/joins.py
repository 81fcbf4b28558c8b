"""Joins with lookup tables such as symbol lists, manifests and company lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left_semi") -> DataFrame:
    """Join ``df`` with a lookup table; a filtering join keeps the column order of ``df``.

    Spark broadcasts the lookup table if its size is below the session's
    threshold and shuffles both sides otherwise.
    """
    joined = df.join(lookup, on=on, how=how)
    if how in ("left_semi", "left_anti"):
        joined = joined.select(*[F.col(f"`{c}`") for c in df.columns])
    return joined
