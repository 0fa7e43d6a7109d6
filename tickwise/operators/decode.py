"""Decoding JSON quote snapshot lines into typed quotes.

A good line is a JSON array of quote objects; ``[]`` is good and yields no
quote. Blank and whitespace-only lines, JSON ``null``, truncated or
single-quoted JSON, a bare object and an array holding ``null`` or a
non-object are bad lines. Inside a good line, a quote is bad when its symbol
is missing or its open or close price is missing, empty or not a number
('1,000' is not; 'NaN' is). Unknown fields are ignored and bare numbers are
read as their text.

``on_error="fail"`` stops the query at the first bad line or quote;
``"drop"`` skips them. The quarantine operators return exactly what
``"drop"`` skips, so nothing is lost silently. Decoding is a narrow
projection plus ``posexplode``: no shuffle, and each line is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.numbers import is_decimal_text, strict_double
from tickwise.schemas import QUOTE, SNAPSHOT

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
QUOTE_COLUMNS = ("line_id", "position", "symbol", "ts", "open", "high", "low", "close", "volume")
ON_ERROR = ("fail", "drop")


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def parse_quote_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' as a UTC instant; null otherwise.

    The zone is part of the parsed text, so the session time zone plays no part.
    """
    normalized = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return F.try_to_timestamp(F.concat(normalized, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def parse_volume(text: Column) -> Column:
    """Integer text as bigint; null when absent or not an integer."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def with_snapshot(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``quotes`` (the parsed array) and ``line_ok`` (the line is a good snapshot).

    The parser ignores what follows a complete value and reads a bare object
    as a one-element array. So the line is parsed as the first of two elements:
    anything but one whole array there leaves another number of elements, or
    none. An array holding ``null`` is bad.
    """
    closed = F.concat(F.lit("["), F.col(value_col), F.lit(",[]]"))
    parsed = lines.withColumn("quotes", F.from_json(closed, T.ArrayType(SNAPSHOT), JSON_OPTIONS))
    parsed = parsed.withColumn("quotes", F.when(F.size("quotes") == 2, F.get("quotes", F.lit(0))))
    quotes = F.col("quotes")
    line_ok = (quotes.isNotNull()
               & ~F.exists(quotes, lambda q: q.isNull()))
    return parsed.withColumn("line_ok", F.coalesce(line_ok, F.lit(False)))


def _raise_unless(ok: Column, message: Column) -> Column:
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def _describe(df: DataFrame, what: str) -> Column:
    if "line_id" in df.columns:
        return F.concat(F.lit(f"bad quote {what} at line_id "), F.col("line_id").cast("string"))
    return F.concat(F.lit(f"bad quote {what}: "), F.substring(F.col("value"), 1, 200))


def good_lines(lines: DataFrame, on_error: str = "fail", value_col: str = "value") -> DataFrame:
    """Every line with ``quotes`` set to its parsed array when good and null when bad.

    With ``on_error="fail"`` the query raises at the first bad line. Bad
    lines are blanked rather than filtered: a filter would be pushed below
    the parse and repeat it for each condition, while exploding a null array
    simply yields no quotes.
    """
    _check_on_error(on_error)
    parsed = with_snapshot(lines, value_col)
    if on_error == "fail":
        gated = F.when(F.col("line_ok"), F.col("quotes")).otherwise(F.raise_error(_describe(parsed, "line")))
    else:
        gated = F.when(F.col("line_ok"), F.col("quotes"))
    return parsed.withColumn("quotes", gated).drop("line_ok")


def exploded_quotes(lines: DataFrame, on_error: str = "fail", keep: Sequence[str] = ("line_id",),
                    value_col: str = "value") -> DataFrame:
    """One row per quote of every good line: ``keep`` columns, ``position`` (1-based) and ``q``.

    The outer explode keeps the optimizer from inferring a non-empty-array
    filter that it would push below, and evaluate on top of, the parse; the
    placeholder rows it emits for bad and empty lines have no position.
    """
    kept = [c for c in keep if c in lines.columns]
    return (good_lines(lines, on_error, value_col)
            .select(*kept, F.posexplode_outer("quotes").alias("pos", "q"))
            .where(F.col("pos").isNotNull())
            .select(*kept, (F.col("pos") + 1).cast("int").alias("position"), "q"))


DEFAULT_REQUIRED = ("symbol", "open", "close")
REQUIRED_FIELDS = ("symbol", "ts", "open", "high", "low", "close", "volume")


def quote_ok(required: Sequence[str] = DEFAULT_REQUIRED, q: Column | None = None) -> Column:
    """A quote is good when every ``required`` field is present and well formed.

    Fields are ``symbol``, ``ts`` (a parseable timestamp) and the price
    fields; by default a quote needs a symbol, an open and a close.
    """
    unknown = set(required) - set(REQUIRED_FIELDS)
    if unknown:
        raise ValueError(f"unknown required fields {sorted(unknown)}")
    q = F.col("q") if q is None else q
    checks = []
    for name in required:
        if name == "symbol":
            checks.append(q["symbol"].isNotNull())
        elif name == "ts":
            checks.append(parse_quote_time(q["timestamp"]).isNotNull())
        elif name == "volume":
            checks.append(parse_volume(q["priceData"]["volume"]).isNotNull())
        else:
            checks.append(is_decimal_text(q["priceData"][name]))
    ok = F.lit(True)
    for check in checks:
        ok = ok & check
    return F.coalesce(ok, F.lit(False))


def typed_quote_fields(q: Column | None = None) -> dict[str, Column]:
    """Typed fields of the quote struct ``q`` (the ``q`` column by default), by output name."""
    q = F.col("q") if q is None else q
    prices = q["priceData"]
    return {
        "symbol": q["symbol"],
        "ts": parse_quote_time(q["timestamp"]),
        "open": strict_double(prices["open"]),
        "high": strict_double(prices["high"]),
        "low": strict_double(prices["low"]),
        "close": strict_double(prices["close"]),
        "volume": parse_volume(prices["volume"]),
    }


def typed_quote_columns() -> list[Column]:
    return [c.alias(name) for name, c in typed_quote_fields().items()]


def decode_quotes(lines: DataFrame, on_error: str = "fail", keep: Sequence[str] = ("line_id",),
                  value_col: str = "value", required: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """Typed quotes: ``keep`` columns, position, symbol, ts, open, high, low, close, volume.

    ``keep`` names line columns carried onto each quote (those present are
    kept): an id, the file name or the arrival time. ``required`` names the
    fields a quote must have well formed (see ``quote_ok``); a quote failing
    them is an error or is skipped, per ``on_error``.
    """
    quotes = exploded_quotes(lines, on_error, keep, value_col)
    ok = quote_ok(required)
    if on_error == "fail":
        # Placeholder rows of empty lines carry no quote; the check must not
        # depend on the order in which the optimizer evaluates predicates.
        quotes = quotes.where(_raise_unless(F.col("q").isNull() | ok, _describe(quotes, "")))
    else:
        quotes = quotes.where(ok)
    kept = [c for c in keep if c in lines.columns]
    return quotes.select(*kept, "position", *typed_quote_columns())


def bad_lines(lines: DataFrame, value_col: str = "value",
              columns: Sequence[str] = ("line_id", "file_name", "value")) -> DataFrame:
    """Raw lines that are not good snapshots, unchanged.

    Each bad line is emitted through a one-element array (none for a good
    line) so that the parse is not repeated inside a pushed-down filter.
    """
    kept = [c for c in columns if c in lines.columns]
    parsed = with_snapshot(lines, value_col)
    row = F.struct(*[F.col(c) for c in kept])
    return parsed.select(F.inline(F.when(~F.col("line_ok"), F.array(row))))


def bad_quotes(lines: DataFrame, keep: Sequence[str] = ("line_id",), value_col: str = "value") -> DataFrame:
    """Quotes of good lines whose symbol, open or close is missing or not a number."""
    quotes = exploded_quotes(lines, "drop", keep, value_col)
    kept = [c for c in keep if c in lines.columns]
    return quotes.where(~quote_ok()).select(*kept, "position", F.col("q.symbol").alias("symbol"))


def close_prices(lines: DataFrame, keep: Sequence[str] = ("line_id",), value_col: str = "value") -> DataFrame:
    """``symbol`` and numeric ``close`` of every quote that has both; open is not needed."""
    quotes = exploded_quotes(lines, "drop", keep, value_col)
    kept = [c for c in keep if c in lines.columns]
    close_text = F.col("q.priceData.close")
    return (quotes.where(F.col("q.symbol").isNotNull() & is_decimal_text(close_text))
            .select(*kept, "position", F.col("q.symbol").alias("symbol"),
                    strict_double(close_text).alias("close")))


def symbol_quote_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``symbol, quotes``: every quote with a symbol counts, whatever its prices."""
    quotes = exploded_quotes(lines, "drop", (), value_col)
    return (quotes.select(F.col("q.symbol").alias("symbol")).where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes")))


# Routing every line in one pass ------------------------------------------------

ROUTED_KINDS = ("quotes", "bad_lines", "bad_quotes")
ROUTED_COLUMNS = {
    "quotes": ("line_id", "position", "symbol", "ts", "open", "high", "low", "close", "volume"),
    "bad_lines": ("line_id", "file_name", "value"),
    "bad_quotes": ("line_id", "file_name", "position", "symbol"),
}
_ROW_TYPES = (("kind", T.StringType()), ("position", T.IntegerType()), ("symbol", T.StringType()),
              ("ts", T.TimestampType()), ("open", T.DoubleType()), ("high", T.DoubleType()),
              ("low", T.DoubleType()), ("close", T.DoubleType()), ("volume", T.LongType()))


def route_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line decoded once into the rows of all three load tables, tagged by ``kind``.

    A bad line gives one ``bad_lines`` row (its ``line_id``, ``file_name``
    and raw ``value``); each quote of a good line gives a ``quotes`` row
    (typed fields) or, when its symbol, open or close is missing or
    malformed, a ``bad_quotes`` row (its line's ``file_name``, position and symbol). Columns are
    ``kind``, ``line_id``, ``file_name``, ``value`` and the quote columns;
    fields a kind does not use are null. One generator and one projection in
    generated code: a job writes all three tables from a single scan and
    parse, without persisting the parsed lines.
    """
    parsed = with_snapshot(lines, value_col)
    # A bad line becomes one placeholder element, so one explode yields the
    # rows of all three tables and the routing runs in generated code.
    elements = F.when(F.col("line_ok"), F.col("quotes")).otherwise(F.array(F.lit(None).cast(QUOTE)))
    kept = [c for c in ("line_id", "file_name") if c in lines.columns]
    exploded = parsed.select(*kept, F.col(value_col).alias("value"), "line_ok",
                             F.posexplode(elements).alias("pos", "q"))
    good = quote_ok()
    kind = (F.when(~F.col("line_ok"), F.lit("bad_lines")).when(good, F.lit("quotes"))
            .otherwise(F.lit("bad_quotes")))
    is_line, is_quote = ~F.col("line_ok"), F.col("line_ok") & good
    typed = typed_quote_fields()
    fields = {"kind": kind, "position": F.when(~is_line, (F.col("pos") + 1).cast("int")),
              "symbol": F.when(~is_line, typed["symbol"])}
    fields.update({name: F.when(is_quote, typed[name]) for name in ("ts", "open", "high", "low", "close", "volume")})
    return exploded.select(
        fields["kind"].alias("kind"), *[c for c in ("line_id",) if c in exploded.columns],
        *[F.when(rows, F.col(c)).alias(c) for c, rows in (("file_name", ~is_quote), ("value", is_line)) if c in exploded.columns],
        *[fields[name].cast(dtype).alias(name) for name, dtype in _ROW_TYPES[1:]])


def routed_schema() -> T.StructType:
    """Schema of ``route_lines`` output, for reading stored routed rows back."""
    fields = [T.StructField("kind", T.StringType()), T.StructField("line_id", T.LongType()),
              T.StructField("file_name", T.StringType()), T.StructField("value", T.StringType())]
    return T.StructType(fields + [T.StructField(name, dtype) for name, dtype in _ROW_TYPES[1:]])


def routed_table(routed: DataFrame, kind: str) -> DataFrame:
    """The rows of one load table (``quotes``, ``bad_lines`` or ``bad_quotes``) with its columns."""
    columns = [c for c in ROUTED_COLUMNS[kind] if c in routed.columns]
    return routed.where(F.col("kind") == kind).select(*columns)
