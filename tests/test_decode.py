"""Decoding snapshot lines: good, bad and odd lines built here, plus reference SQL."""

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from tickwise.operators import decode


def quote(symbol='"AAA"', ts='"2024-01-01 10:00:00"', open_='"10.0000"', close='"13.0000"', extra=""):
    fields = [f'"symbol":{symbol}'] if symbol is not None else []
    fields.append(f'"timestamp":{ts}')
    prices = []
    if open_ is not None:
        prices.append(f'"open":{open_}')
    prices += ['"high":"13.5"', '"low":"9.5"']
    if close is not None:
        prices.append(f'"close":{close}')
    prices.append('"volume":"100"')
    fields.append('"priceData":{' + ",".join(prices) + "}")
    return "{" + ",".join(fields) + extra + "}"


GOOD = [
    "[" + quote() + "]",
    "[]",
    "[ " + quote(symbol='"bbb "', open_="1.50", extra=',"note":"données"') + " , " + quote(ts='"2024-01-01T10:05:00"') + " ]",
    "[" + quote(close='"NaN"', ts='""') + "," + quote(close='"1,000"') + "," + quote(open_=None) + "," + quote(close='""') + "]",
]
BAD = ["", "   ", "null", "[null]", '[{"symbol":', "[{'symbol':'A'}]", quote(), "[1]", "[" + quote() + ",null]"]


@pytest.fixture
def lines(spark):
    rows = [(i + 1, f"f{i % 3}", v) for i, v in enumerate(GOOD + BAD)]
    return spark.createDataFrame(rows, "line_id long, file_name string, value string")


def test_drop_mode_keeps_good_quotes(lines):
    got = {(r.line_id, r.position): r for r in decode.decode_quotes(lines, on_error="drop").collect()}
    assert sorted(got) == [(1, 1), (3, 1), (3, 2), (4, 1)]
    assert got[(3, 1)].symbol == "bbb " and got[(3, 1)].open == 1.5
    assert str(got[(3, 2)].ts) == "2024-01-01 10:05:00"
    assert math.isnan(got[(4, 1)].close) and got[(4, 1)].ts is None
    assert got[(1, 1)].volume == 100 and got[(1, 1)].high == 13.5


def test_quarantines_cover_what_is_dropped(lines):
    bad = sorted(r.line_id for r in decode.bad_lines(lines).collect())
    assert bad == list(range(len(GOOD) + 1, len(GOOD) + len(BAD) + 1))
    bad_quotes = sorted((r.line_id, r.position) for r in decode.bad_quotes(lines).collect())
    assert bad_quotes == [(4, 2), (4, 3), (4, 4)]


def test_close_prices_need_no_open(lines):
    got = sorted((r.line_id, r.position) for r in decode.close_prices(lines).collect())
    assert got == [(1, 1), (3, 1), (3, 2), (4, 1), (4, 3)]


def test_fail_mode_raises_on_a_bad_line(lines):
    with pytest.raises((PySparkException, Py4JJavaError)):
        decode.decode_quotes(lines, on_error="fail").collect()


def test_fail_mode_raises_on_a_bad_quote(spark):
    df = spark.createDataFrame([(1, "[" + quote(close='"1,000"') + "]")], "line_id long, value string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        decode.decode_quotes(df, on_error="fail").collect()


def test_fail_mode_passes_clean_lines(spark):
    df = spark.createDataFrame([(1, "[" + quote() + "]"), (2, "[]")], "line_id long, value string")
    assert decode.decode_quotes(df, on_error="fail").count() == 1
