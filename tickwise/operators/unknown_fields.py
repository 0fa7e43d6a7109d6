"""Fields of the snapshot feed that the quote format doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.decode import JSON_OPTIONS, with_snapshot
from tickwise.schemas import PRICE_FIELDS, QUOTE

#: JSON types by how Spark names the types of values that it finds in JSON text.
_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def _json_type(value: Column) -> Column:
    spark_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    return F.when(value.isNull(), "null").otherwise(F.coalesce(F.try_element_at(known, spark_type), F.lit("number")))


def unknown_fields(lines: DataFrame) -> DataFrame:
    """place ('quote' or 'priceData'), field, type, quotes that hold it, and when the first of them arrived.

    Bad lines are left out; quotes with bad prices count.
    """
    good = with_snapshot(lines).where("line_ok").select("arrived_at", "value")
    quotes = good.select("arrived_at", F.explode(F.from_json("value", "array<map<string,variant>>", JSON_OPTIONS)).alias("quote"))
    prices = F.try_variant_get(F.try_element_at("quote", F.lit("priceData")), "$", "map<string,variant>")
    places = quotes.select("arrived_at", F.explode(F.array(
        F.struct(F.lit("quote").alias("place"), F.array(*map(F.lit, QUOTE.fieldNames())).alias("known"), F.col("quote").alias("fields")),
        F.struct(F.lit("priceData").alias("place"), F.array(*map(F.lit, PRICE_FIELDS)).alias("known"), prices.alias("fields")))).alias("p"))
    fields = (places.select("arrived_at", "p.place", "p.known", F.explode("p.fields").alias("field", "content"))
              .where(~F.array_contains("known", F.col("field"))))
    return (fields.groupBy("place", "field", _json_type(F.col("content")).alias("type"))
            .agg(F.count("*").alias("quotes"), F.min("arrived_at").alias("first_arrived_at")))
