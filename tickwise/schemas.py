"""Schemas of the quote feed: the JSON wire format and the typed tables."""

from pyspark.sql import types as T

PRICE_FIELDS = ("open", "high", "low", "close", "volume")

# A bar inside a snapshot quote. Every leaf is text on the wire; numbers are
# parsed and checked after decoding, so a malformed price never fails the
# JSON decoder itself.
PRICE_DATA = T.StructType([T.StructField(name, T.StringType()) for name in PRICE_FIELDS])

QUOTE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("priceData", PRICE_DATA),
])

# One snapshot line: a JSON array of quotes.
SNAPSHOT = T.ArrayType(QUOTE)

QUOTE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DecimalType(18, 4)),
    T.StructField("high", T.DecimalType(18, 4)),
    T.StructField("low", T.DecimalType(18, 4)),
    T.StructField("close", T.DecimalType(18, 4)),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

QUOTE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

KEYED_VALUES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# Decoded quotes, one row per quote of a snapshot line.
QUOTES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

TABLE_SCHEMAS = {
    "quote_bars": QUOTE_BARS,
    "quote_lines": QUOTE_LINES,
    "text_lines": TEXT_LINES,
    "keyed_values": KEYED_VALUES,
}
