"""Queries over the ``keyed_values`` table (key string, value double)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import keyed
from tickwise.sources.tables import read_table


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_values").select("key", "value")


def key_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of non-null values per key."""
    return keyed.key_sum_count(_pairs(spark, folder))


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of non-null values per key."""
    return keyed.mean_by_key(_pairs(spark, folder))


def gain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of positive values per key."""
    return keyed.gain_totals(_pairs(spark, folder))


def loss_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of magnitudes of negative values per key."""
    return keyed.loss_totals(_pairs(spark, folder))


def loss_totals_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Loss total per key where a lone loss keeps its negative sign."""
    return keyed.loss_totals(_pairs(spark, folder), compat=True)


def keyed_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """RSI per key from its gain and loss totals."""
    return keyed.keyed_rsi(_pairs(spark, folder))


def keyed_rsi_compat(spark: SparkSession, folder: str) -> DataFrame:
    """RSI per key where a lone loss keeps its negative sign."""
    return keyed.keyed_rsi(_pairs(spark, folder), compat=True)


# Reference SQL (DuckDB). Doubles: NaN > 0 is true in DuckDB as in Spark, so
# gains exclude NaN explicitly.

KEY_SUM_COUNT_SQL = """
SELECT key, sum(value) AS total, count(value) AS n FROM keyed_values GROUP BY key
"""

MEAN_BY_KEY_SQL = """
SELECT key, sum(value) / count(value) AS mean FROM keyed_values WHERE value IS NOT NULL GROUP BY key
"""

GAIN_TOTALS_SQL = """
SELECT key, sum(value) AS gain FROM keyed_values WHERE value > 0 AND NOT isnan(value) GROUP BY key
"""

LOSS_TOTALS_SQL = """
SELECT key, sum(abs(value)) AS loss FROM keyed_values WHERE value < 0 GROUP BY key
"""

LOSS_TOTALS_COMPAT_SQL = """
SELECT key, CASE WHEN count(*) = 1 THEN sum(value) ELSE sum(abs(value)) END AS loss
FROM keyed_values WHERE value < 0 GROUP BY key
"""

KEYED_RSI_SQL = """
WITH a AS (
  SELECT key, sum(value) FILTER (WHERE value > 0 AND NOT isnan(value)) AS gain,
         sum(abs(value)) FILTER (WHERE value < 0) AS loss
  FROM keyed_values GROUP BY key),
r AS (SELECT *, CASE WHEN loss / 10.0 <> 0 THEN (gain / 10.0) / (loss / 10.0) ELSE 0.0 END AS rs
      FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL)
SELECT key, gain, loss, 100.0 - 100.0 / (1.0 + rs) AS rsi FROM r
"""

KEYED_RSI_COMPAT_SQL = """
WITH a AS (
  SELECT key, sum(value) FILTER (WHERE value > 0 AND NOT isnan(value)) AS gain,
         CASE WHEN count(*) FILTER (WHERE value < 0) = 1 THEN sum(value) FILTER (WHERE value < 0)
              ELSE sum(abs(value)) FILTER (WHERE value < 0) END AS loss
  FROM keyed_values GROUP BY key),
r AS (SELECT *, CASE WHEN loss / 10.0 <> 0 THEN (gain / 10.0) / (loss / 10.0) ELSE 0.0 END AS rs
      FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL)
SELECT key, gain, loss,
       CASE WHEN 1.0 + rs = 0 THEN CAST('-inf' AS DOUBLE) ELSE 100.0 - 100.0 / (1.0 + rs) END AS rsi
FROM r
"""
