"""Long windows against windows that copy every row, and signals against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.compare import Result, assert_same, duck
from tickwise.functions.windows import flatten_window
from tickwise.operators.long_windows import long_windows
from tickwise.plans import indicator_jobs
from tickwise.sources.tables import read_table


def _partials():
    return {"bars": F.count("close"), "total": F.sum("close"), "highest": F.max("close")}


MERGES = {"bars": F.sum, "total": F.sum, "highest": F.max}


@pytest.mark.parametrize("length,slide", [("3 hours", "7 minutes"), ("2 hours", "10 minutes"), ("10 minutes", "10 minutes"), ("50 seconds", "20 seconds")])
def test_equal_to_copying_every_row(spark, sf001, length, slide):
    bars = read_table(spark, sf001, "quote_bars").where("symbol < 'M'")
    direct = flatten_window(bars.groupBy(F.window("ts", length, slide).alias("window"), "symbol")
                            .agg(*[e.cast("decimal(38,4)").alias(n) for n, e in _partials().items()]))
    found = long_windows(bars, ["symbol"], _partials(), MERGES, length, slide)
    assert_same(found, Result(direct.columns, direct.collect()), ["window_start", "symbol"])


def test_rows_are_shuffled_at_most_twice(spark, sf001):
    found = long_windows(read_table(spark, sf001, "quote_bars"), ["symbol"], _partials(), MERGES, "1 day", "1 minute")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_signals_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    found = indicator_jobs.rsi_signal_job(spark, folder)
    assert_same(found, duck(folder, indicator_jobs.RSI_SIGNAL_SQL), ["window_start", "symbol"])
    assert found.count() > 10


def test_partitions_stay_small(spark, sf001):
    found = long_windows(read_table(spark, sf001, "quote_bars"), ["symbol"], _partials(), MERGES, "1 day", "1 minute")
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
