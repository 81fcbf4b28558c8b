"""As-of joins: the latest event at or before each row, without sorting a whole day in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import minute_bucket

#: Minutes of a day, as text.
MINUTES = "transform(sequence(0, 1439), m -> format_string('%02d:%02d', m div 60, m % 60))"


def seconds_of_day(time: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` time."""
    part = lambda at: F.substring(time, at, 2).cast("int")
    return part(1) * 3600 + part(4) * 60 + part(7)


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, values: Sequence[str],
                  name: str = "latest", blocks: DataFrame | None = None) -> DataFrame:
    """``rows`` with the struct ``name``: ``at`` and ``values`` of the latest event of the same ``keys``.

    Both sides have the column ``at``, an ``HH:mm:ss`` time; an event of the
    row's own second counts. Of several events in a second, the one with the
    greatest ``values`` counts. Without an event the struct is null.

    Rows and events meet in blocks of one minute. What earlier minutes leave
    behind is one event a minute, so only those are put in order for a whole
    day. ``blocks`` lists the ``keys`` and minutes (``block``) that rows can
    have; it defaults to those of ``rows``, which then are computed twice.
    """
    keys, block = list(keys), minute_bucket(at).alias("block")
    event = F.struct(at, *values).alias("event")
    own = F.struct(*rows.columns).alias("row")
    marks = rows.select(*keys, F.col(at), block, own).unionByName(
        events.select(*keys, F.col(at), block, event), allowMissingColumns=True
    )
    inside = Window.partitionBy(*keys, "block").orderBy(at, F.col("row").isNotNull(), "event")
    found = marks.withColumn("near", F.last("event", ignorenulls=True).over(inside)).where("row IS NOT NULL")

    last = events.select(*keys, block, event).groupBy(*keys, "block").agg(F.max("event").alias("event"))
    if blocks is None:
        blocks = rows.select(*keys, block).distinct()
    ends = last.unionByName(blocks.select(*keys, "block"), allowMissingColumns=True).groupBy(*keys, "block").agg(
        F.max("event").alias("event"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "block", F.max("event").over(earlier).alias("carried")).where("carried IS NOT NULL")
    joined = found.join(carried, [*keys, "block"], "left")
    return joined.select("row.*", F.coalesce("near", "carried").alias(name))


def every_minute(days: DataFrame) -> DataFrame:
    """Each row of ``days`` with every minute of the day, as ``block``."""
    return days.select("*", F.explode(F.expr(MINUTES)).alias("block"))
