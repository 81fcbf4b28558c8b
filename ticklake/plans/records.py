"""Company record jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.columns import has_marker, marker_tail
from ticklake.operators.joins import lookup_join
from ticklake.operators.records import explode_records as explode, record_counts
from ticklake.operators.universe import filter_universe, raw_universe
from ticklake.sinks.text import publish_partitioned
from ticklake.sources import scans, tables

# A grouped-record line that parses, in SQL: '(' symbol ',' ... '(' payload '))'.
_PARSED_SQL = r"""
parsed AS (
  SELECT source_file, part_file, line_no,
         regexp_extract(line, '(?s)^\(([^,]*),[^(]*\((.*)\)\)$', 1) AS symbol,
         regexp_extract(line, '(?s)^\(([^,]*),[^(]*\((.*)\)\)$', 2) AS payload
  FROM grouped_records WHERE regexp_matches(line, '(?s)^\(([^,]*),[^(]*\((.*)\)\)$'))
"""

# Its elements: trailing commas removed, split at commas, 0-based positions.
_ELEMENTS_SQL = """
elements AS (
  SELECT p.*, e.pos - 1 AS pos, e.record FROM parsed p,
  LATERAL (SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS record FROM (
    SELECT CASE WHEN regexp_replace(payload, ',+$', '') = '' AND payload <> '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(payload, ',+$', ''), ',') END AS l)) e)
"""

READ_GROUPED_RECORDS_SQL = f"""
WITH {_PARSED_SQL} SELECT source_file, part_file, line_no, symbol, payload FROM parsed
"""

UNPARSED_GROUPED_RECORDS_SQL = r"""
SELECT source_file, part_file, line_no, line FROM grouped_records
WHERE NOT regexp_matches(line, '(?s)^\(([^,]*),[^(]*\((.*)\)\)$')
"""

EXPLODE_RECORDS_SQL = f"""
WITH {_PARSED_SQL}, {_ELEMENTS_SQL}
SELECT part_file, line_no, symbol, CAST(pos AS INTEGER) AS pos, record FROM elements
"""

SPLIT_RECORDS_BY_COMPANY_SQL = f"""
WITH {_PARSED_SQL}, {_ELEMENTS_SQL},
tails AS (SELECT DISTINCT regexp_extract(line, '(?s).*NSE(.*)$', 1) AS tail FROM file_manifest
          WHERE list_name = 'record_files' AND contains(line, 'NSE'))
SELECT source_file, symbol, part_file, line_no, CAST(pos AS INTEGER) AS pos, record FROM elements
WHERE contains(source_file, 'NSE')
  AND regexp_extract(source_file, '(?s).*NSE(.*)$', 1) IN (SELECT tail FROM tails)
  AND symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'companies')
"""

SPLIT_RECORDS_TRIMMED_SQL = SPLIT_RECORDS_BY_COMPANY_SQL.replace(
    "CAST(pos AS INTEGER) AS pos, record FROM elements",
    r"CAST(pos AS INTEGER) AS pos, regexp_replace(record, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS record"
    " FROM elements",
)

COMPANY_RECORD_COUNTS_SQL = f"""
WITH s AS ({SPLIT_RECORDS_BY_COMPANY_SQL})
SELECT source_file, symbol, count(DISTINCT (part_file, line_no)) AS n_lines, count(*) AS n_records,
       count(*) FILTER (WHERE record = '') AS n_empty
FROM s GROUP BY ALL
"""


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every parsed record list, for all companies."""
    parsed = scans.read_grouped_records(tables.grouped_records(spark, root))
    return explode(parsed).select("part_file", "line_no", "symbol", "pos", "record")


def unparsed_grouped_records(spark: SparkSession, root: str) -> DataFrame:
    """Grouped-record lines that do not parse, set aside by every record job."""
    return scans.grouped_record_rejects(tables.grouped_records(spark, root))


def listed_record_lines(spark: SparkSession, root: str) -> DataFrame:
    """Grouped-record lines of the result files the manifest lists."""
    tails = scans.listed_tails(tables.file_manifest(spark, root), "record_files")
    records = tables.grouped_records(spark, root)
    keyed = records.where(has_marker("source_file")).withColumn("tail", marker_tail("source_file"))
    return lookup_join(keyed, tails, "tail").drop("tail")


def company_records(spark: SparkSession, root: str, trim: bool = False) -> DataFrame:
    """Records of listed files and listed companies, one row per record."""
    parsed = scans.read_grouped_records(listed_record_lines(spark, root))
    companies = raw_universe(tables.symbol_lists(spark, root), "companies")
    return explode(filter_universe(parsed, companies), trim=trim).select(
        "source_file", "symbol", "part_file", "line_no", "pos", "record"
    )


def split_records_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Records filed under their source file and listed company, untrimmed."""
    return company_records(spark, root)


def split_records_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`split_records_by_company`, each record trimmed of edge white space."""
    return company_records(spark, root, trim=True)


def company_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, records and empty records per source file and listed company."""
    return record_counts(company_records(spark, root))


def run_split_records_by_company(spark: SparkSession, root: str, out: str, trim: bool = False,
                                 fmt: str = "text"):
    """Write one folder per source file and company, one record per line.

    Each source file's folder (all its companies) is published at once, so a
    rerun after a stop writes only the source files still missing.
    ``fmt="parquet"`` writes the record rows with their line and position
    instead. Lines that do not parse are set aside under ``<out>/_rejected``
    (Parquet), in a folder for each source file. Companies without records get no folder.
    Returns the publish report.
    """
    records = company_records(spark, root, trim=trim)
    if fmt == "text":
        records = records.select(F.col("record").alias("value"), "source_file", "symbol")
    report = publish_partitioned(records, out, ["source_file", "symbol"], fmt=fmt, depth=1)
    rejects = scans.grouped_record_rejects(listed_record_lines(spark, root))
    publish_partitioned(rejects, f"{out.rstrip('/')}/_rejected", ["source_file"], fmt="parquet")
    return report
