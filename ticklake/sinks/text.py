"""Writers for the text layouts, with no-overwrite and resume rules.

Partitioned outputs are published one partition folder at a time: the job
writes into a staging folder it creates for this run, then renames each
finished partition folder into place. On file systems with atomic renames, such
as HDFS, a folder is either complete or absent; on most object stores a rename
is a copy, so a run that stops there can leave a part of a folder. A folder
that already exists is never replaced, and a rerun after a stop writes only
the partitions still missing.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import SEP, plain_decimal
from ticklake.operators.joins import lookup_join


@dataclass
class PublishReport:
    """Partition folders written and refused by one publishing run, and those that it left as they were."""

    written: list[str] = field(default_factory=list)
    refused: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def pipe_line(*cols: Column | str) -> Column:
    """Fields joined by the pipe character; a null field becomes empty, so field count is fixed."""
    return F.concat_ws(SEP, *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols])


def number_text(c: Column | str) -> Column:
    """A double in plain decimal notation (shortest round-trip text)."""
    return plain_decimal(c)


def existing_partitions(spark: SparkSession, root: str, partition_cols: Sequence[str]) -> DataFrame:
    """Partition values already published under ``root`` (one row per folder).

    Only folder names are listed, so the listing is one row per partition,
    not per file or record.
    """
    fs, jvm = _fs(spark, root)
    pattern = "/".join([root.rstrip("/")] + [f"{c}=*" for c in partition_cols])
    rows = []
    for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []:
        if st.isDirectory():
            parts = str(st.getPath().toUri().getPath()).rstrip("/").split("/")[-len(partition_cols):]
            rows.append(tuple(unquote(p.split("=", 1)[1]) for p in parts))
    schema = ", ".join(f"`{c}` string" for c in partition_cols)
    return spark.createDataFrame(rows, schema)


def publish_partitioned(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    fmt: str = "text",
    resume: bool = True,
    depth: int | None = None,
    order_by: Sequence[str] = (),
    gathered: bool = False,
) -> PublishReport:
    """Write ``df`` partitioned by ``partition_cols``, publishing one folder per unit.

    The published unit is the folder of the first ``depth`` partition
    columns (all of them by default); for records filed by source file and
    company, ``depth=1`` publishes each source file's folder, with all its
    companies, in one rename, which keeps the number of renames bounded by
    the number of source files. With ``resume`` the units already present
    under ``root`` are filtered out before writing (an anti join against the
    folder listing), so a rerun writes only what is missing. A unit folder
    that was there before is listed as skipped, also if ``df`` has new rows for
    it. ``order_by`` sorts the rows of each file. With ``gathered`` the rows
    are written by the tasks that have them, for rows that already lie together
    by folder, such as the lines of daily files. A folder is never overwritten: if one appears between the check and the rename,
    it is left alone and reported as refused.
    """
    spark = df.sparkSession
    partition_cols = list(partition_cols)
    unit_cols = partition_cols[: depth or len(partition_cols)]
    fs, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    todo, report = df, PublishReport()
    if resume and fs.exists(Path(root)):
        done = existing_partitions(spark, root, unit_cols)
        todo = lookup_join(df, done, unit_cols, "left_anti")
        report.skipped = sorted("/".join(f"{c}={row[c]}" for c in unit_cols) for row in done.collect())
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    if not gathered:
        # One task writes a small folder, so it has one file; Spark splits the large ones.
        todo = todo.hint("rebalance", *[F.col(c) for c in partition_cols])
    if order_by:
        todo = todo.sortWithinPartitions(*partition_cols, *order_by)
    todo.write.mode("errorifexists").partitionBy(*partition_cols).format(fmt).save(staging)
    pattern = "/".join([staging] + ["*"] * len(unit_cols))
    staging_path = str(Path(staging).toUri().getPath())
    for st in fs.globStatus(Path(pattern)) or []:
        if not st.isDirectory():
            continue
        src = st.getPath()
        rel = str(src.toUri().getPath())[len(staging_path) + 1:]
        dst = Path(f"{root.rstrip('/')}/{rel}")
        if fs.exists(dst):
            report.refused.append(rel)
            continue
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            report.written.append(rel)
        else:
            report.refused.append(rel)
    fs.delete(Path(staging), True)
    return report


def write_text(df: DataFrame, line: Column, root: str, partition_cols: Sequence[str] = (),
               mode: str = "errorifexists") -> None:
    """Write one text line per row, optionally partitioned, in one job."""
    out = df.select(line.alias("value"), *partition_cols)
    writer = out.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.text(root)
