"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node with a link.

    ``links`` has the long columns ``a`` and ``b``. Each pass hangs the
    neighbours of every node on the smallest of them, first the larger and then
    the smaller ones, until nothing changes. The number of passes grows with
    the logarithm of the longest chain. Every pass is a table in the shared
    folder. Minima are combined before each shuffle, so a node with very many
    links is no burden; only a checksum of the links reaches the driver.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    stars, before = saved(stars, "links"), None
    while (now := _checksum(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(smaller.union(least).distinct(), "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select("v", "v").distinct()
    )


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
