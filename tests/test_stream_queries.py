"""Replayed streams and jobs over the landed tables against reference SQL.

Each query replays a table through its streaming job (or runs its batch job)
and reads back what the job stored; the result must equal the SQL over the
same table.
"""

import subprocess
import sys

import pytest
from tickwise.streaming import  text_jobs

WINDOW_SYMBOL = ["window_start", "symbol"]


def test_windowed_lines_are_all_printed(spark, sf001, capsys):
    rows = text_jobs.windowed_lines_job_query(spark, sf001).collect()
    # Values may hold line breaks, so compare the whole printed text.
    printed = capsys.readouterr().out
    assert len(rows) > 20
    lines = ["\t".join(map(str, row)) for row in rows]
    assert all(line in printed for line in lines)


def test_rows_of_a_large_batch_are_printed_by_their_tasks():
    # A process of its own, as what tasks print comes out of the process that Spark was started from.
    code = """
from pyspark.sql import SparkSession
from tickwise.sinks.files import print_all

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
lines = spark.range(0, 300, 1, 3).selectExpr("id", "concat('line ', id) AS value")
type(lines).toLocalIterator = None  # the driver must not fetch them
print_all(lines, "many lines", here=200)
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert {f"{i}\tline {i}" for i in range(300)} <= set((done.stdout + "\n" + done.stderr).splitlines())
