"""Laws the indicators obey, plan shapes, and source wiring."""

import re

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.operators import windowed
from tickwise.plans import bar_queries as q
from tickwise.sources.lines import socket_lines
from tickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def bars(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "quote_bars")


def test_rsi_stays_within_bounds(bars):
    out = windowed.rsi(bars).agg(F.min("rsi"), F.max("rsi"), F.count("*")).first()
    assert out[2] > 0 and 0 < out[0] and out[1] < 100


def test_gain_minus_loss_is_the_sum_of_deltas(bars):
    totals = windowed.window_indicators(bars).select(
        "window_start", "symbol", (F.coalesce("gain", F.lit(0.0)) - F.coalesce("loss", F.lit(0.0))).alias("net"))
    sums = (bar_ops.with_profit(bars).where(F.col("delta").isNotNull())
            .groupBy(F.window("ts", "10 minutes", "5 minutes").alias("w"), "symbol")
            .agg(F.sum("delta").cast("double").alias("net"))
            .select(F.col("w.start").alias("window_start"), "symbol", "net"))
    joined = totals.join(sums, ["window_start", "symbol"]).where(F.abs(totals.net - sums.net) > 1e-9)
    assert joined.count() == 0


def test_each_bar_counts_in_two_windows(bars):
    total = windowed.window_quote_count(bars).agg(F.sum("bars")).first()[0]
    assert total == 2 * bars.count()


def test_repartitioning_changes_nothing(bars):
    a = sorted(windowed.rsi(bars).collect())
    b = sorted(windowed.rsi(bars.repartition(13, "ts")).collect())
    assert a == b


def test_join_of_totals_equals_conditional_aggregate(bars):
    joined = windowed.join_totals(windowed.window_gains(bars), windowed.window_losses(bars))
    assert sorted(joined.collect()) == sorted(windowed.gain_loss_join(bars).collect())


def test_one_shuffle_for_mean_and_rsi(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for df in (q.moving_average(spark, folder), q.rsi(spark, folder)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 or plan.count("ShuffleQueryStage") == 1
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_symbol_filter_reaches_the_scan(spark, data_root):
    plan = q.symbol_filter(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,QZX)" in plan


def test_socket_source_is_wired_by_options(spark):
    df = socket_lines(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["value", "arrived_at"]


def test_scans_read_only_the_columns_used(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cases = [(q.moving_average, {"symbol", "ts", "close"}),
             (q.rsi, {"symbol", "ts", "open", "close"}),
             (q.window_reduce_max, {"ts", "close"}),
             (q.bar_arrival_lag, {"symbol", "ts", "received_at"})]
    for query, columns in cases:
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
        assert set(re.findall(r"(\w+):", read)) == columns, (query.__name__, read)
