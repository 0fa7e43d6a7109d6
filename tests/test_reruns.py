"""Reruns replace what an earlier run wrote, and only once they succeed."""

import pytest

from tickwise.operators import bars, decode
from tickwise.sinks.files import read_window_files, write_window_files

# Made-up snapshot lines; BAD ones are deliberately corrupted.
GOOD = '[{"symbol": "A", "timestamp": "2026-02-02 15:00:00", "priceData": {"open": "1.0", "close": "2.0"}}]'
BAD = [f"{GOOD} junk", f"{GOOD}{GOOD}", f"{GOOD}]", GOOD.replace('"2.0"', "NaN"), GOOD[1:-1], f"{GOOD},{GOOD}", "null", "[null]", "", GOOD[:40], f"{GOOD}, 1"]


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def test_only_whole_json_arrays_are_good(spark):
    rows = decode.with_snapshot(lines(spark, [GOOD, f" {GOOD} ", "[]", *BAD])).orderBy("line_id").collect()
    assert [r.line_ok for r in rows] == [True] * 3 + [False] * len(BAD)


def test_infinity_is_no_price(spark):
    loaded = decode.route_lines(lines(spark, [GOOD.replace('"2.0"', '"Infinity"')]))
    assert decode.routed_table(loaded, "bad_quotes").count() == 1


def test_windows_that_are_gone_are_removed(spark, scratch):
    rows = spark.createDataFrame([(1000, "(A,1.0)"), (2000, "(A,2.0)")], "window_end_ms long, line string")
    write_window_files(rows, f"{scratch}/w")
    write_window_files(rows.limit(1), f"{scratch}/w")
    assert read_window_files(spark, f"{scratch}/w").count() == 1


def test_days_are_utc_in_any_session_zone(spark):
    df = spark.sql("select 'A' as symbol, timestamp'2026-02-03 01:00:00Z' as ts, timestamp'2026-02-03 01:00:01Z' as received_at")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(bars.arrival_lag(df).first().day) == "2026-02-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
