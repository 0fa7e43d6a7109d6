"""Jobs over the landed feeds against reference SQL, reruns and merges in any order."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickwise.functions.windows import utc_day
from tickwise.operators import daily
from tickwise.plans import feed_jobs
from tickwise.sources.tables import read_table

CASES = [
    (feed_jobs.daily_candle_job, feed_jobs.DAILY_CANDLE_JOB_SQL, ["symbol", "day"]),
    (feed_jobs.crossover_backtest_job, feed_jobs.CROSSOVER_BACKTEST_JOB_SQL, ["symbol", "buy_day"]),
    (feed_jobs.moving_average_restatement_job, feed_jobs.MOVING_AVERAGE_RESTATEMENT_JOB_SQL, ["window_start", "symbol"]),
    (feed_jobs.quote_history_merge_job, feed_jobs.QUOTE_HISTORY_MERGE_JOB_SQL, ["symbol", "ts"]),
    (feed_jobs.snapshot_price_check_job, feed_jobs.SNAPSHOT_PRICE_CHECK_JOB_SQL, ["line_id", "position"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder_name, query, sql, key):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), duck(folder, sql), key)


def test_rerun_of_a_day_replaces_it(spark, sf001, scratch):
    bars = read_table(spark, sf001, "quote_bars")
    whole = sorted(feed_jobs.write_daily_candles(spark, bars, scratch).collect(), key=str)
    day = bars.select(F.min(utc_day("ts"))).first()[0]
    one_day = bars.where(utc_day("ts") == F.lit(day))
    assert sorted(feed_jobs.write_daily_candles(spark, one_day, scratch).collect(), key=str) == whole
    doubled = feed_jobs.write_daily_candles(spark, one_day.withColumn("close", F.col("close") * 2), scratch)
    assert doubled.count() == len(whole)


def test_trades_of_made_up_prices(spark):
    # Made up for the test: flat, then up (bought), then down (sold), then up to the end.
    prices = [10] * 10 + [12, 13, 5, 5, 5, 5, 20, 30]
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(i), p) for i, p in enumerate(prices)]
    trades = daily.crossover_trades(spark.createDataFrame(rows, "symbol string, day date, close int")
                                    .withColumn("close", F.col("close").cast("decimal(18,4)"))).orderBy("buy_day").collect()
    assert [(t.buy_day.day, t.buy_price, t.sell_day and t.sell_day.day, t.sell_price, t.profit) for t in trades] == [
        (11, 12, 13, 5, -7), (18, 30, None, None, 0)]


def test_merges_in_any_order_give_one_history(spark, sf001, scratch):
    lines = read_table(spark, sf001, "quote_lines")
    early, late = lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1")
    want = feed_jobs.merge_quotes(spark, lines, os.path.join(scratch, "whole")).collect()
    history = os.path.join(scratch, "parts")
    for part in (late, early, late, lines.limit(0)):
        got = feed_jobs.merge_quotes(spark, part, history)
    assert sorted(map(str, got.collect())) == sorted(map(str, want))
