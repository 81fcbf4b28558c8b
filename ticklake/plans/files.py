"""Jobs that start from the exchange's text files and read nothing else.

Each job takes the folders of the data files, the list files and an output
folder. It sets aside what it can't use under ``<out>/rejected``: list lines
without the marker, and data lines that lack a field or hold an unreadable
number. Folders that an earlier run stored stay as they are, so a rerun with
more files adds the missing days. Each run stores the list lines it rejects
in a folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import SEP, file_name, has_marker, marker_tail, month_from_path, trade_date_from_path
from ticklake.operators import bars as B
from ticklake.operators.joins import lookup_join
from ticklake.operators.records import explode_records
from ticklake.operators.universe import filter_universe, raw_universe
from ticklake.plans.bars import bar_layout, publish_minute_bars, publish_second_bars, second_bars_of_days, with_index_level
from ticklake.session import fresh_subdir
from ticklake.sinks.text import publish_partitioned
from ticklake.sources import scans
from ticklake.sources.text import numbered_lines, parse_lines, read_grouped_record_files

Paths = str | Sequence[str]

TRADE_FIELDS = ["trade_id", "symbol", "series", "trade_time", "price", "volume"]
INDEX_FIELDS = ["tag", "tick_time", "index_value"]
MINUTE_BAR_FIELDS = ["trade_id", "symbol", "trade_date", "unused", "series", "minute", "price", "volume"]
SECOND_BAR_FIELDS = ["trade_id", "symbol", "series", "trade_date", "trade_time", "price", "volume", "index_value"]


def _list(spark: SparkSession, path: str, name: str, column: str) -> DataFrame:
    """A list file in the form of the list tables."""
    return numbered_lines(spark, path).select(F.lit(name).alias("list_name"), "line_no", F.col("value").alias(column))


def _listed(lines: DataFrame, manifest: DataFrame, list_name: str, path: str, out: str) -> DataFrame:
    """Lines of the listed files, with the ``tail`` of their path; list lines without the marker are stored as rejected."""
    rejects = scans.manifest_rejects(manifest).withColumn("run", F.lit(uuid.uuid4().hex))
    publish_partitioned(rejects, f"{out}/rejected/lists", ["run"], fmt="parquet")
    keyed = lines.where(has_marker(path)).withColumn("tail", marker_tail(path))
    return lookup_join(keyed, scans.listed_tails(manifest, list_name), "tail")


def _stored(spark: SparkSession, folder: str, partitions: list[str], fields: list[str], numbers: list[str]) -> DataFrame:
    """Stored bars read back from their text lines."""
    schema = ", ".join(f"{c} string" for c in ["value", *partitions])
    lines = spark.read.schema(schema).text(folder, lineSep="\n")
    return parse_lines(lines, fields, numbers)[0]


def minute_bars_from_files(spark: SparkSession, trade_files: Paths, list_file: str, universe_file: str,
                           out: str) -> DataFrame:
    """Minute bars of the universe's symbols from the listed day files, by way of stored tagged lines.

    The tagged lines go to ``<out>/tagged`` and the bars to ``<out>/bars``, both by month and day. Returns the stored
    bars, those of earlier runs included.
    """
    out = out.rstrip("/")
    lines = _listed(numbered_lines(spark, trade_files), _list(spark, list_file, "trade_files", "line"), "trade_files",
                    "path", out)
    day = trade_date_from_path("path")
    tagged = lines.select(month_from_path("path").alias("month"), day.alias("trade_date"),
                          F.concat(day, F.lit(SEP), "value").alias("value"))
    publish_partitioned(tagged, f"{out}/tagged", ["month", "trade_date"], gathered=True)
    stored = spark.read.schema("value string, month string, trade_date string").text(f"{out}/tagged", lineSep="\n")
    rows, rejected = parse_lines(stored, ["trade_date", *TRADE_FIELDS], ["price", "volume"])
    publish_partitioned(rejected, f"{out}/rejected/trades", ["month", "trade_date"])
    # The bars take month and day from a path.
    trades = rows.withColumn("path", F.concat_ws("/", "month", "trade_date")).drop("month", "trade_date")
    universe = raw_universe(_list(spark, universe_file, "universe", "entry"), "universe")
    publish_minute_bars(bar_layout(B.minute_bars(filter_universe(trades, universe))), f"{out}/bars", by_day=True)
    return _stored(spark, f"{out}/bars", ["month", "day"], MINUTE_BAR_FIELDS, ["price", "volume"]).select(
        "trade_id", "symbol", "trade_date", "month", "series", "minute", "price", "volume"
    )


def second_bars_from_files(spark: SparkSession, trade_files: Paths, index_files: Paths, list_file: str,
                           universe_file: str, out: str) -> DataFrame:
    """Second bars with the index level, from the listed day files and the index files of the same days.

    The symbol list is cleaned first. The bars go to ``<out>/bars`` by day. Returns the stored bars.
    """
    out = out.rstrip("/")
    manifest = _list(spark, list_file, "trade_files", "line")
    listed = _listed(numbered_lines(spark, trade_files), manifest, "trade_files", "path", out).drop("tail")
    trades, bad_trades = parse_lines(listed, TRADE_FIELDS, ["price", "volume"])
    ticks, bad_ticks = parse_lines(numbered_lines(spark, index_files), INDEX_FIELDS, ["index_value"])
    for name, bad in (("trades", bad_trades), ("index", bad_ticks)):
        dated = bad.select(trade_date_from_path("path").alias("trade_date"), "value")
        publish_partitioned(dated, f"{out}/rejected/{name}", ["trade_date"])
    universe = _list(spark, universe_file, "broad500", "entry")
    bars = with_index_level(*second_bars_of_days(trades, ticks, manifest, universe))
    publish_second_bars(bars, f"{out}/bars")
    return _stored(spark, f"{out}/bars", ["trade_date"], SECOND_BAR_FIELDS, ["price", "volume", "index_value"]).select(
        *SECOND_BAR_FIELDS
    )


def split_records_from_files(spark: SparkSession, record_files: Paths, list_file: str, companies_file: str,
                             out: str) -> DataFrame:
    """Records of the listed result files, filed under their source and listed company.

    ``<out>/records`` has a folder for each source and company, with one record
    a line. Returns the records with their source, file and position.
    """
    out = out.rstrip("/")
    lines = _listed(read_grouped_record_files(spark, record_files), _list(spark, list_file, "record_files", "line"),
                    "record_files", "source_file", out)
    lines = lines.withColumn("source_file", F.col("tail")).drop("tail")
    publish_partitioned(scans.grouped_record_rejects(lines), f"{out}/rejected/records", ["source_file"], fmt="parquet")
    companies = raw_universe(_list(spark, companies_file, "companies", "entry"), "companies")
    found = fresh_subdir(spark, "records")
    explode_records(filter_universe(scans.read_grouped_records(lines), companies)).select(
        F.col("source_file").alias("source"), file_name("part_file").alias("part_file"), "symbol", "pos", "record"
    ).write.parquet(found)
    records = spark.read.parquet(found)
    filed = records.select("source", "symbol", F.col("record").alias("value"))
    publish_partitioned(filed, f"{out}/records", ["source", "symbol"], depth=1)
    return records
