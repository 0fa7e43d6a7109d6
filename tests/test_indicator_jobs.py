"""Releases, exact totals, percentiles, drawdowns and unknown fields against reference SQL or Python."""

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickwise.operators import exact, unknown_fields
from tickwise.plans import indicator_jobs as jobs
from tickwise.sinks.releases import current_release, publish
from tickwise.sources.tables import read_table

INF, NAN = float("inf"), float("nan")


@pytest.mark.parametrize("query,sql,key", [
    (jobs.market_release_job, jobs.MARKET_RELEASE_SQL, ["measure", "window_start", "symbol"]),
    (jobs.drawdown_report_job, jobs.DRAWDOWN_REPORT_SQL, ["symbol"])], ids=["market_release", "drawdown"])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder_name, query, sql, key):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), duck(folder, sql), key)


def test_a_release_is_seen_whole_or_not_at_all(spark, sf001, scratch):
    def seen():
        return sorted(map(str, jobs.read_indicators(spark, scratch).collect()))

    with pytest.raises(FileNotFoundError):
        current_release(spark, scratch, ["rsi"])
    bars = read_table(spark, sf001, "quote_bars")
    jobs.publish_indicators(bars, scratch)
    former = seen()
    names = list(jobs.MEASURES)
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail for the test")).cast("double").alias("value"))
    with pytest.raises(Exception, match="made to fail"):
        publish({**current_release(spark, scratch, names[:2]), names[2]: broken}, scratch)
    assert seen() == former
    jobs.publish_indicators(bars, scratch)
    assert seen() == former
    jobs.publish_indicators(bars.where("symbol = 'QZX'"), scratch)
    assert 0 < len(seen()) < len(former)


def _exact(values):
    """math.fsum, with the sums that it refuses."""
    if not values:
        return None
    if any(map(math.isnan, values)) or {INF, -INF} <= set(values):
        return NAN
    infinite = [v for v in values if math.isinf(v)]
    if infinite:
        return infinite[0]
    try:
        return math.fsum(values)
    except OverflowError:
        half = math.fsum(v / 4 for v in values)
        return half * 4


def _assert_exact(rows, pairs):
    values = defaultdict(list)
    for key, value in pairs:
        values[key] += [] if value is None else [value]
    want = {k: (_exact(v), _exact([x for x in v if x > 0]), _exact([-x for x in v if x < 0])) for k, v in values.items()}
    got = {r.key: (r.total, r.gain, r.loss) for r in rows}
    assert len(rows) == len(got) and {k: list(map(repr, v)) for k, v in got.items()} == {k: [repr(x + 0.0 if x else x and x) if x != 0 or x is None else "0.0" for x in v] for k, v in want.items()}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_totals_of_the_table_are_exact(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _assert_exact(jobs.exact_key_totals(spark, folder).collect(), map(tuple, read_table(spark, folder, "keyed_values").collect()))


def test_totals_of_all_sizes_are_exact(spark):
    r = random.Random(7)
    rows = [("cancels", v) for v in (1e16, 1.0, -1e16)] + [("tiny", 5e-324)] * 3 + [("huge", 1.7e308)] * 3 + [("huge back", v) for v in (1.7e308, 1.7e308, -1.7e308)]
    rows += [("powers", s * 2.0 ** e) for e in range(-1074, 1023) for s in (1, -0.5)] + [("none", None), ("zero", -0.0), ("", 0.1), (" ", 0.1)]
    rows += [("nan", NAN), ("nan", 1.0), ("both", INF), ("both", -INF), ("up", INF), ("up", -3.0), ("down", -INF)]
    rows += [(f"k{r.randrange(5)}", r.choice([-1, 1]) * r.random() * 10 ** r.randint(-300, 300)) for _ in range(4000)]
    _assert_exact(exact.exact_totals(spark.createDataFrame(rows, "key string, value double").repartition(5)).collect(), rows)


def test_percentiles_are_close_in_rank(spark, sf001):
    closes = defaultdict(list)
    for r in duck(sf001, "SELECT (epoch(ts)::BIGINT // 300 - i) * 300 AS s, symbol, close FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL").rows:
        closes[r[0], r[1]].append(float(r[2]))
    rows = jobs.window_close_percentiles(spark, sf001).withColumn("s", F.unix_seconds("window_start")).collect()
    assert len(rows) == len(closes)
    for r in rows:
        found, n = closes[r.s, r.symbol], r.bars
        assert n == len(found) and min(found) <= r.p05 <= r.median <= r.p95 <= max(found)
        for q, v in ((0.05, r.p05), (0.5, r.median), (0.95, r.p95)):
            assert sum(x < v for x in found) <= (q + 0.01) * n and sum(x <= v for x in found) >= (q - 0.01) * n


def _unknown(lines):
    """Counted with Python's JSON parser, for good lines."""
    found = {}
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    for line in lines:
        for quote in json.loads(line.value):
            prices = quote.get("priceData")
            for place, fields, known in (("quote", quote, {"symbol", "timestamp", "priceData"}),
                                         ("priceData", prices if isinstance(prices, dict) else {}, {"open", "high", "low", "close", "volume"})):
                for field in set(fields) - known:
                    at = found.setdefault((place, field, kinds[type(fields[field])]), [0, line.arrived_at])
                    at[:] = at[0] + 1, min(at[1], line.arrived_at)
    return {k: tuple(v) for k, v in found.items()}


def _fields(rows):
    return {(r.place, r.field, r.type): (r.quotes, r.first_arrived_at) for r in rows}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_unknown_fields_of_the_feed(spark, request, folder_name):
    from tickwise.operators.decode import with_snapshot

    folder = request.getfixturevalue(folder_name)
    good = with_snapshot(read_table(spark, folder, "quote_lines")).where("line_ok").select("value", "arrived_at").collect()
    assert _fields(jobs.unknown_field_report_job(spark, folder).collect()) == _unknown(good) != {}


def test_unknown_fields_of_all_types(spark):
    # Made up for the test.
    values = ['[{"Symbol": 1, "x": null, "x y": [1], "\\u00e9": {"open": 2}, "priceData": {"open": "1", "vwap": 1.5, "ok": true, "n": null}}]',
              '[ {"x" : "a"}, {"x":1e400, "big": 123456789012345678901234567890123456789012345} ]', '{"x": 1}', "", '[{"x": 2}', '[{"priceData": 3}]', '[{"priceData": null}]']
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string").withColumn("arrived_at", F.timestamp_seconds("line_id"))
    good = lines.where("line_id in (0, 1, 5, 6)").collect()
    assert _fields(unknown_fields.unknown_fields(lines).collect()) == _unknown(good)
