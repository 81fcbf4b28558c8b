"""Writers: text layouts, plain numbers, no-overwrite publishing and resume."""

from __future__ import annotations

import glob
import os
from urllib.parse import unquote

import pytest

from ticklake.functions.columns import plain_decimal
from ticklake.plans import ingest, records
from ticklake.plans.forecast import run_walk_forward_forecast
from ticklake.sinks.text import publish_partitioned
from ticklake.sources.text import read_minute_bar_files, read_tagged_trade_files

from .helpers import LIST_SCHEMA, MANIFEST_SCHEMA, RECORD_SCHEMA


@pytest.mark.parametrize("value, text", [
    (314.0, "314.0"), (107.15, "107.15"), (1.0e7, "10000000.0"), (12345678.9, "12345678.9"),
    (0.0001, "0.0001"), (1.5e-7, "0.00000015"), (-2.5e8, "-250000000.0"), (1e20, "100000000000000000000.0"),
    (None, None),
])
def test_plain_decimal(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_decimal("x").alias("s")).first().s == text


def test_tag_days_publish_and_resume(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from ticklake.functions.columns import month_from_path, trade_date_from_path

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "tagged")
    listed = ingest.listed_trades(spark, root)
    first_day = listed.select(trade_date_from_path("path").alias("d")).agg(F.min("d")).first()[0]
    # A run that stopped after its first day: only that day's folder exists.
    partial = listed.where(trade_date_from_path("path") == first_day).select(
        month_from_path("path").alias("month"), trade_date_from_path("path").alias("trade_date"),
        F.lit("written before the stop").alias("value"))
    assert len(publish_partitioned(partial, out, ["month", "trade_date"]).written) == 1
    rerun = ingest.run_tag_trade_days(spark, root, out)
    assert rerun.written and all(first_day not in d for d in rerun.written) and not rerun.refused
    kept = spark.read.text(next(os.path.join(out, m, d) for m in os.listdir(out) for d in
                                os.listdir(os.path.join(out, m)) if first_day in d)).collect()
    assert {r.value for r in kept} == {"written before the stop"}
    again = ingest.run_tag_trade_days(spark, root, out)
    assert again.written == [] and again.refused == []
    days = rerun.written
    total = sum(read_tagged_trade_files(spark, os.path.join(out, d)).count() for d in days)
    assert total == ingest.tag_trade_days(spark, root).where(F.col("trade_date") != first_day).count()


def test_publish_never_overwrites(spark, scratch):
    out = os.path.join(scratch, "pub")
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "value string, day string")
    assert sorted(publish_partitioned(df, out, ["day"]).written) == ["day=1", "day=2"]
    before = open(next(os.path.join(out, "day=1", f) for f in os.listdir(os.path.join(out, "day=1"))
                       if f.startswith("part-"))).read()
    df2 = spark.createDataFrame([("changed", "1"), ("c", "3")], "value string, day string")
    report = publish_partitioned(df2, out, ["day"])
    assert report.written == ["day=3"]
    after = open(next(os.path.join(out, "day=1", f) for f in os.listdir(os.path.join(out, "day=1"))
                      if f.startswith("part-"))).read()
    assert before == after
    report = publish_partitioned(df2, out, ["day"], resume=False)
    assert sorted(report.refused) == ["day=1", "day=3"]
    assert not [d for d in os.listdir(out) if d.startswith("_staging")]


def test_minute_bar_text_round_trip(spark, data_dir, scratch):
    from ticklake.plans.bars import build_minute_bars

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "bars")
    bars = build_minute_bars(spark, root)
    ingest.write_minute_bar_lines(bars, out)
    line = spark.read.text(out).first().value
    assert line.split("|")[3:5] == ["", "EQ"] and len(line.split("|")) == 8
    back = read_minute_bar_files(spark, out)
    got = sorted((r.symbol, r.trade_date, r.minute, r.price) for r in back.collect())
    exp = sorted((r.symbol, r.trade_date, r.minute, r.price) for r in bars.collect())
    assert got == exp
    with pytest.raises(Exception):
        ingest.write_minute_bar_lines(bars, out)


def test_company_folders(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "companies")
    report = records.run_split_records_by_company(spark, root, out)
    rows = records.split_records_by_company(spark, root)
    assert len(report.written) == rows.select("source_file").distinct().count()
    folders = [(s, c) for s in os.listdir(out) if s.startswith("source_file=")
               for c in os.listdir(os.path.join(out, s)) if c.startswith("symbol=")]
    assert len(folders) == rows.select("source_file", "symbol").distinct().count()
    again = records.run_split_records_by_company(spark, root, out)
    assert again.written == [] and [unquote(s) for s in again.skipped] == sorted(map(unquote, report.written))


def test_rejected_lines_of_later_files_are_stored(spark, scratch):
    # Made-up record lines; the second one of each file is cut short.
    files = [f"/results/NSE/Feb/2031020{d}.trd" for d in (3, 4)]
    lines = [(f, f"{f}/part-0", i, line) for f in files for i, line in enumerate(["(AAA,List(1:2:3))", "(AAA,List(1:2"])]
    out = os.path.join(scratch, "companies")
    for listed in (1, 2):
        root = os.path.join(scratch, f"run-{listed}")
        manifest = [("record_files", i, f"hdfs://store.test{f}") for i, f in enumerate(files[:listed])]
        spark.createDataFrame(lines, RECORD_SCHEMA).write.parquet(f"{root}/grouped_records.parquet")
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).write.parquet(f"{root}/file_manifest.parquet")
        spark.createDataFrame([("companies", 0, "AAA")], LIST_SCHEMA).write.parquet(f"{root}/symbol_lists.parquet")
        records.run_split_records_by_company(spark, root, out)
        assert spark.read.parquet(f"{out}/_rejected").count() == listed


def test_small_folders_hold_one_file(spark, scratch):
    rows = spark.range(400).selectExpr("cast(id as string) value", "id % 4 as day").repartition(8)
    publish_partitioned(rows, f"{scratch}/days", ["day"])
    for day in range(4):
        assert len([f for f in os.listdir(f"{scratch}/days/day={day}") if f.endswith(".txt")]) == 1


def test_forecast_folders(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "forecast")
    report = run_walk_forward_forecast(spark, root, out)
    assert report.written
    part = spark.read.parquet(os.path.join(out, "forecasts", report.written[0]))
    idx = [r.idx for r in part.collect()]
    assert idx == sorted(idx)
    assert spark.read.parquet(os.path.join(out, "models")).count() > 0


def test_minute_bar_months_are_never_overwritten(spark, data_dir, scratch):
    from ticklake.plans import bars

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "months")
    first = bars.run_build_minute_bars(spark, root, out)
    assert first.written and all(w.startswith("month=") for w in first.written)
    assert bars.run_build_minute_bars(spark, root, out).written == []
    lines = spark.read.text(out).collect()
    assert len(lines) == bars.build_minute_bars(spark, root).count()
    assert all(len(r.value.split("|")) == 8 and r.value.split("|")[3:5] == ["", "EQ"] for r in lines)


def test_forecast_from_stored_bars_equals_forecast_from_trades(spark, data_dir, scratch):
    from ticklake.plans import bars, forecast

    root = os.path.join(data_dir, "sf0.001")
    folders = [os.path.join(scratch, name) for name in ("once", "twice")]
    for folder in folders:
        bars.run_build_minute_bars(spark, root, folder)
    want = forecast.walk_forward_forecast(spark, root)
    for paths in (folders[0], [f"{f}/month=*" for f in folders]):
        got = forecast.forecast_stored_bars(spark, paths)
        assert got.columns == want.columns and got.exceptAll(want).count() == 0 and got.count() == want.count() > 0


def test_second_bar_days(spark, data_dir, scratch):
    from ticklake.plans import bars

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "days")
    report = bars.run_build_second_bars_with_index(spark, root, out)
    expected = bars.build_second_bars_with_index(spark, root)
    assert sorted(report.written) == sorted(f"trade_date={r.trade_date}" for r in
                                            expected.select("trade_date").distinct().collect())
    assert spark.read.text(out).count() == expected.count()


def test_command_line(spark, data_dir, scratch, capsys):
    from ticklake.__main__ import main

    main(["tag-days", os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "cli")])
    assert '"written": ["month=' in capsys.readouterr().out


def test_parquet_layouts_and_month_pruning(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "typed")
    report = ingest.run_tag_trade_days(spark, root, out, fmt="parquet")
    assert report.written
    typed = spark.read.parquet(out)
    assert typed.count() == ingest.tag_trade_days(spark, root).count()
    text_out = os.path.join(scratch, "text")
    ingest.run_tag_trade_days(spark, root, text_out)
    months = [r.month for r in ingest.tag_trade_days(spark, root).select("month").distinct().collect()]
    some = read_tagged_trade_files(spark, text_out, months=months[:1])
    assert some.count() == ingest.tag_trade_days(spark, root).where(F.col("month") == months[0]).count()


def test_quarantine_tables(spark, data_dir, scratch):
    from ticklake.plans import quality

    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "quarantine")
    quality.run_quarantine(spark, root, out)
    assert spark.read.parquet(f"{out}/trades").count() == quality.validate_trades(spark, root).count() > 0
    assert spark.read.parquet(f"{out}/index_ticks").count() == quality.validate_index_ticks(spark, root).count()


def test_gathered_rows_are_written_by_the_tasks_that_have_them(spark, scratch):
    rows = spark.range(0, 40, 1, 4).selectExpr("CAST(id AS string) AS value", "CAST(id DIV 20 AS string) AS day")
    report = publish_partitioned(rows, f"{scratch}/out", ["day"], gathered=True)
    assert report.written == ["day=0", "day=1"]
    assert len(glob.glob(f"{scratch}/out/day=0/part-*")) == len(glob.glob(f"{scratch}/out/day=1/part-*")) == 2
    assert sorted(int(r.value) for r in spark.read.text(f"{scratch}/out").collect()) == list(range(40))
