"""Arrival lag, the keyless pane maximum and profit text on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.operators import panes

SCHEMA = "symbol string, ts timestamp, close decimal(18,4), received_at timestamp"


def _t(text):
    return dt.datetime.fromisoformat(text)


def test_arrival_lag_counts_strictly_later_than_threshold(spark):
    rows = [
        ("AAA", _t("2024-01-01 10:00:00"), Decimal("1"), _t("2024-01-01 10:05:00")),     # exactly 5 minutes
        ("AAA", _t("2024-01-01 10:01:00"), Decimal("1"), _t("2024-01-01 10:06:01")),     # 301 seconds
        ("AAA", _t("2024-01-01 10:01:00"), Decimal("1"), _t("2024-01-01 10:06:01")),     # repeated bar
        ("AAA", _t("2024-01-01 23:59:59"), None, _t("2024-01-03 00:00:00")),             # next-day landing
        ("aaa ", _t("2024-01-02 00:00:00"), Decimal("2"), _t("2024-01-02 00:00:00")),    # other symbol
    ]
    out = {(r.symbol, r.day.isoformat()): (r.bars, r.late_bars, r.max_lag_seconds)
           for r in bar_ops.arrival_lag(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {("AAA", "2024-01-01"): (4, 3, 86401.0), ("aaa ", "2024-01-02"): (1, 0, 0.0)}


def test_pane_maximum_equals_direct_sliding_maximum(spark):
    base = _t("2024-01-01 10:00:00")
    rows = [("X", base + dt.timedelta(seconds=s), Decimal(v), base) for s, v in
            [(0, "5"), (1, "7"), (3, "2"), (6, "9"), (11, "1"), (12, "1"), (25, "4"), (25, "8")]]
    bars = spark.createDataFrame(rows, SCHEMA)
    reduced = panes.window_reduce(bars, {"m": F.max("close")}, {"m": F.max}, "10 seconds", "6 seconds")
    direct = (bars.groupBy(F.window("ts", "10 seconds", "6 seconds").alias("w"))
              .agg(F.max("close").alias("m"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "m"))
    assert sorted(reduced.collect()) == sorted(direct.collect())
    # Window starts are multiples of 6 seconds; offsets from 10:00:00 to maxima.
    got = {int((r.window_start - base).total_seconds()): r.m for r in reduced.collect()}
    assert got == {-6: Decimal("7"), 0: Decimal("9"), 6: Decimal("9"), 12: Decimal("1"),
                   18: Decimal("8"), 24: Decimal("8")}


def test_profit_text_rounds_half_even_without_leading_zero(spark):
    from tickwise.functions.numbers import profit_text

    cases = [(0.0, ".0000"), (-0.05, "-.0500"), (1263.41, "1263.4100"), (0.03125, ".0312"),
             (0.09375, ".0938"), (-0.00001, "-.0000")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r.t for r in df.select(profit_text(F.col("v")).alias("t")).collect()]
    assert got == [t for _, t in cases]
    exact = df.select(F.col("v").cast("decimal(18,5)").alias("v"))
    assert [r.t for r in exact.select(profit_text(F.col("v")).alias("t")).collect()] == got
