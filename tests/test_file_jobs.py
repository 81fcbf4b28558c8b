"""Jobs that start from text files, on small files made up for the tests."""

from __future__ import annotations

import os

from ticklake.plans import files

from .test_text_sources import _write

MARKED = "/data/NSE/NSE/Feb/20310203.trd"


def _lists(scratch, universe, extra=()):
    return (_write(f"{scratch}/files.txt", [f"hdfs://store.test{MARKED}", "/no/marker/20310204.trd", *extra]),
            _write(f"{scratch}/universe.txt", universe))


def _read(spark, path):
    return sorted(r.value for r in spark.read.text(path, recursiveFileLookup=True).collect())


def test_minute_bars_set_bad_lines_aside(spark, scratch):
    _write(f"{scratch}/in{MARKED}", ["7|AAA|EQ|09:15:01|10.0|5", "9|AAA|EQ|09:15:02|20.0|1", "8|AAA|EQ|09:15:03||4",
                                     "3|AAA|EQ|09:15:04|ten|4", "4|AAA", "5|BBB|EQ|09:15:04|1.0|4"])
    _write(f"{scratch}/in/data/NSE/NSE/Feb/20310204.trd", ["1|AAA|EQ|09:15:01|10.0|5"])
    out = f"{scratch}/out"
    rows = files.minute_bars_from_files(spark, f"{scratch}/in", *_lists(scratch, ["AAA"]), out).collect()
    assert [tuple(r) for r in rows] == [("9", "AAA", "20310203", "Feb", "EQ", "09:15", 15.0, 6.0)]
    assert _read(spark, f"{out}/rejected/trades") == ["20310203|3|AAA|EQ|09:15:04|ten|4", "20310203|4|AAA"]
    assert [r.line for r in spark.read.parquet(f"{out}/rejected/lists").collect()] == ["/no/marker/20310204.trd"]
    assert os.path.isdir(f"{out}/tagged/month=Feb/trade_date=20310203")


def test_a_later_day_of_a_stored_month_is_added(spark, scratch):
    second = "/data/NSE/NSE/Feb/20310204.trd"
    _write(f"{scratch}/in{MARKED}", ["7|AAA|EQ|09:15:01|10.0|5"])
    lists = _lists(scratch, ["AAA"])
    assert files.minute_bars_from_files(spark, f"{scratch}/in", *lists, f"{scratch}/out").count() == 1
    _write(f"{scratch}/in{second}", ["8|AAA|EQ|09:16:01|11.0|2"])
    lists = _lists(scratch, ["AAA"], [f"hdfs://store.test{second}", "another bad line"])
    rows = files.minute_bars_from_files(spark, f"{scratch}/in", *lists, f"{scratch}/out").collect()
    assert sorted((r["trade_date"], r["minute"], r["month"]) for r in rows) == [("20310203", "09:15", "Feb"), ("20310204", "09:16", "Feb")]
    rejected = {r["line"] for r in spark.read.parquet(f"{scratch}/out/rejected/lists").collect()}
    assert rejected == {"/no/marker/20310204.trd", "another bad line"}


def test_second_bars_fold_the_index_in_line_order(spark, scratch):
    _write(f"{scratch}/in{MARKED}", ["7|AAA|EQ|09:15:01|10.0|5", "10|AAA|EQ|09:15:01|20.0|1", "8|AAA|EQ|09:15:03|1.0|4"])
    ticks = ["L|09:15:01|100.0", "L|09:15:01|300.0", "L|09:15:01|", "L|09:15:01|50.0", "L|09:15:03"]
    _write(f"{scratch}/index/20310203.nft", ticks)
    rows = files.second_bars_from_files(spark, f"{scratch}/in", f"{scratch}/index", *_lists(scratch, [" AAA\r"]),
                                        f"{scratch}/out").collect()
    assert [tuple(r) for r in rows] == [("7", "AAA", "EQ", "20310203", "09:15:01", 10.0, 6.0, 125.0)]
    assert _read(spark, f"{scratch}/out/rejected/index") == ["L|09:15:03"]


def test_records_of_a_later_source_are_filed_too(spark, scratch):
    second = "/data/NSE/NSE/Feb/20310204.trd"
    _write(f"{scratch}/in{MARKED}/part-0", ["(AAA,List(1, 2,))", "(AAA,List(3"])
    _write(f"{scratch}/in{second}/part-0", ["(AAA,List())", "(BBB,List(4))", "broken"])
    for extra, want in (((), 2), ((second,), 3)):
        rows = files.split_records_from_files(spark, f"{scratch}/in", *_lists(scratch, ["AAA"], extra), f"{scratch}/out")
        assert rows.count() == want
    assert ("/Feb/20310203.trd", "part-0", "AAA", 1, " 2") in [tuple(r) for r in rows.collect()]
    assert _read(spark, f"{scratch}/out/records") == ["", " 2", "1"]
    assert {r.line for r in spark.read.parquet(f"{scratch}/out/rejected/records").collect()} == {"(AAA,List(3", "broken"}
