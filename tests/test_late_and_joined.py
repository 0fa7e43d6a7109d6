"""Late bars as corrections, and two feeds joined as streams, against batch results."""

import os
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import Result, assert_same
from tickwise.operators.windowed import exact_mean
from tickwise.functions.windows import flatten_window, sliding_window
from tickwise.schemas import QUOTE_BARS
from tickwise.sources.tables import read_table
from tickwise.streaming import corrections
from tickwise.streaming.closing import close_windows, finish

KEY = ["window_start", "symbol"]


def _batch_averages(bars):
    out = (bars.where("close is not null").groupBy(sliding_window("ts", "10 minutes", "5 minutes").alias("window"), "symbol")
           .agg(F.count("*").alias("bars"), exact_mean(F.col("close")).alias("avg_close")))
    rows = flatten_window(out)
    return Result(rows.columns, rows.collect())


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_replayed_averages_equal_the_batch_result(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    found = corrections.average_correction_stream_job(spark, folder)
    assert found.columns == ["window_start", "window_end", "symbol", "bars", "late_bars", "avg_close"]
    assert_same(found.drop("late_bars"), _batch_averages(read_table(spark, folder, "quote_bars")), KEY)


def test_bars_of_closed_windows_become_corrections(spark, sf001, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    bars = read_table(spark, sf001, "quote_bars")
    days = F.dayofmonth("ts")
    published = []
    # The second and third part bring bars for days that are long over, each after a restart.
    for part in (bars.where((days > 12) & (F.col("volume") % 2 == 0)), bars.where(days <= 12),
                 bars.where((days > 12) & ~F.coalesce(F.col("volume") % 2 == 0, F.lit(False)))):
        part.coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(QUOTE_BARS).parquet(inbox)
        finish(corrections.average_correction_job(spark, stream, out, state_partitions=2))
        published.append({tuple(r) for r in spark.read.parquet(f"{out}/published").drop("batch").collect()})
    close_windows(spark, f"{out}/end")
    finish(corrections.average_correction_job(spark, spark.readStream.schema(QUOTE_BARS).parquet(inbox), out, state_partitions=2))
    found = corrections.corrected_averages(spark, out)
    assert_same(found.drop("late_bars"), _batch_averages(bars), KEY)
    assert published[0] and published[0] <= published[1] <= published[2]
    assert found.where("late_bars > 0 and late_bars < bars").count() > 0 and found.where("late_bars = bars").count() > 0


def test_bars_reach_the_rule_added_up():
    # Made-up bars.
    closes = pa.array([Decimal("1.5000"), Decimal("-2.0000"), Decimal("3.0000")], pa.decimal128(28, 4))
    bars = pa.table({"symbol": ["A", "A", "B"], "day": [0, 0, 0], "start": [300, 300, 300], "close": closes})
    added = pa.Table.from_batches(corrections._added_up(bars.to_batches(max_chunksize=1))).to_pylist()
    assert sorted(tuple(r.values()) for r in added) == [("A", 0, 300, 2, Decimal("-0.5000"), "1.5000,-2.0000"), ("B", 0, 300, 1, Decimal("3.0000"), "3.0000")]
