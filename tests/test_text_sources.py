"""Raw text readers and the rows the typed scans set aside."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ticklake.operators import bars as B
from ticklake.sources import scans, tables
from ticklake.sources import text as T


def _write(path: str, lines) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(f"{line}\n" for line in lines))
    return path


def test_index_file_keeps_line_order(spark, scratch):
    # Made-up index lines, deliberately out of time order.
    path = _write(f"{scratch}/index/level50/20310203.nft", ["L50|09:15:02|21500.5", "L50|09:15:01|21501.0",
                                                             "L50|09:15:02|21502.25"])
    rows = T.read_index_files(spark, path).orderBy("line_no").collect()
    assert [(r.tick_time, r.index_value) for r in rows] == [
        ("09:15:02", 21500.5), ("09:15:01", 21501.0), ("09:15:02", 21502.25)]


def test_lists_and_records_are_read_verbatim(spark, scratch):
    symbols = _write(f"{scratch}/symbols.txt", [" AAA", "BBB\t", "", "AAA"])
    assert [r.symbol for r in T.read_symbol_file(spark, symbols).collect()] == [" AAA", "BBB\t", "", "AAA"]
    manifest = _write(f"{scratch}/files.txt", ["/d/NSE/NSE/Feb/20310203.trd", "/d/archive/20310203.trd"])
    lines = T.read_manifest_file(spark, manifest).withColumn("list_name", F.lit("trade_files")).withColumn(
        "line_no", F.monotonically_increasing_id())
    assert [r.tail for r in scans.read_manifest(lines).collect()] == ["/Feb/20310203.trd"]
    assert scans.manifest_rejects(lines).count() == 1
    records = _write(f"{scratch}/results/NSE/Feb/20310203.trd/part-00000", ["(AAA,List(1:2.0:3, 4:5.0:6))",
                                                                           "(BBB,List(7:8.0:9"])
    read = T.read_grouped_record_files(spark, records)
    assert {r.source_file.rpartition("/")[2] for r in read.collect()} == {"20310203.trd"}
    assert [(r.symbol, r.payload) for r in scans.read_grouped_records(read).collect()] == [
        ("AAA", "1:2.0:3, 4:5.0:6")]
    assert scans.grouped_record_rejects(read).count() == 1


def test_tagged_trade_text_round_trip(spark, data_dir, scratch):
    from ticklake.plans import ingest

    root = os.path.join(data_dir, "sf0.001")
    out = f"{scratch}/tagged"
    ingest.tagged_line(tables.trades(spark, root)).select(F.col("line").alias("value")).write.text(out)
    back = T.read_tagged_trade_files(spark, out)
    want = tables.trades(spark, root).select(
        F.substring_index(F.substring_index("path", "/", -1), ".", 1).alias("trade_date"),
        "trade_id", "symbol", "series", "trade_time", "price", "volume")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_set_aside_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    trades = tables.trades(spark, root)
    rejects = scans.trade_rejects(trades)
    unreadable = trades.where(F.col("price").isNull() | F.col("volume").isNull()).count()
    assert unreadable > 0 and rejects.count() == unreadable
    assert scans.read_trades(trades).count() + unreadable == trades.count()
    ticks = tables.index_ticks(spark, root)
    assert scans.index_tick_rejects(ticks).count() == ticks.where(F.col("index_value").isNull()).count() > 0


def test_every_tagged_root_is_read(spark, scratch):
    roots = []
    for day in ("20310203", "20310204"):
        line = f"{day}|1|AAA|EQ|09:15:00|10.5|3"
        _write(f"{scratch}/{day}/month=Feb/trade_date={day}/part-0", [line])
        roots.append(f"{scratch}/{day}")
    read = T.read_tagged_trade_files(spark, roots, months=["Feb"])
    assert sorted(r.trade_date for r in read.collect()) == ["20310203", "20310204"]


def test_bars_from_text_files_equal_bars_from_the_table(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    trades, ticks = tables.trades(spark, root).toPandas(), tables.index_ticks(spark, root).toPandas()
    # The text files have only readable lines: the raw readers fail on bad numbers.
    trades, ticks = trades.dropna(subset=["price", "volume"]), ticks.dropna(subset=["index_value"])
    for path, rows in trades.groupby("path"):
        cells = zip(rows.trade_id, rows.symbol, rows.series, rows.trade_time, rows.price, rows.volume, strict=True)
        _write(f"{scratch}/{path.split('://')[-1]}", ["|".join(map(str, c)) for c in cells])
    for path, rows in ticks.sort_values("line_no").groupby("path"):
        cells = zip(rows.tag, rows.tick_time, rows.index_value, strict=True)
        _write(f"{scratch}/{path.split('://')[-1]}", ["|".join(map(str, c)) for c in cells])
    files = lambda end: [os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f.endswith(end)]
    for job, table, text in (
        (B.minute_bars, tables.trades, T.read_trade_files(spark, files(".trd"))),
        (B.second_bars, tables.trades, T.read_trade_files(spark, files(".trd"))),
        (B.index_per_second, tables.index_ticks, T.read_index_files(spark, files(".nft"))),
    ):
        want, got = job(table(spark, root)), job(text)
        assert got.exceptAll(want).count() == 0 and want.count() == got.count() > 0


def test_a_line_is_split_once_for_all_its_fields(spark):
    lines = spark.createDataFrame([("a|1|x",), ("b||y",), ("c|z|y",), ("d",), (None,)], "value string")
    kept, rejected = T.parse_lines(lines, ["name", "size", "kind"], ["size"])
    assert sorted(map(tuple, kept.collect())) == [("a", 1.0, "x"), ("b", None, "y")]
    assert rejected.columns == ["value"] and {r.value for r in rejected.collect()} == {"c|z|y", "d", None}
    for df in (kept, rejected):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
