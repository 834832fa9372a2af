"""Listing messages: validation, typed parsing and publishing.

Works the same on a batch DataFrame of messages and on a streaming one
(all expressions are stateless), so batch reports and stream jobs share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, VariantType

from landlens.functions.listing import utc_date
from landlens.functions.variants import json_type, text_of
from landlens.schema import LISTING_FIELDS, MESSAGE_LISTING_SCHEMA

NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def is_json(value: Column) -> Column:
    """The text is one valid JSON document."""
    # Inside an object, followed by a field that the text cannot know, one document leaves exactly these two fields.
    end = F.md5(value)
    wrapped = F.concat(F.lit('{"v":'), value, F.lit(',"end":"'), end, F.lit('"}'))
    whole = (F.size(F.json_object_keys(wrapped)) == 2) & (F.get_json_object(wrapped, "$.end") == end)
    return F.coalesce(whole, F.lit(False))


def is_json_object(value: Column) -> Column:
    """The text is a valid JSON document whose top level is an object."""
    return is_json(value) & F.json_object_keys(value).isNotNull()


def message_reason(value: Column) -> Column:
    """Why a message cannot carry a listing, or null when it is a JSON object."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~is_json(value), F.lit(NOT_JSON))
        .when(~is_json_object(value), F.lit(NOT_OBJECT))
    )


def message_validation(messages: DataFrame) -> DataFrame:
    """Unusable messages with the reason (null value, not JSON, not an object)."""
    return (
        messages.select("partition", "offset", "timestamp", message_reason(F.col("value")).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# Text fields are read as variants, which keep the JSON type: a number there is no text.
_PARSED_SCHEMA = StructType(
    [
        StructField(f.name, VariantType() if f.dataType == StringType() else f.dataType)
        for f in MESSAGE_LISTING_SCHEMA.fields
    ]
)


def _typed_field(field: StructField) -> Column:
    """A listing field of the parsed message; null if its JSON type does not fit."""
    value = F.col(f"_parsed.{field.name}")
    if field.dataType == StringType():
        value = text_of(value)
    elif field.dataType == DoubleType():
        # The reader also takes the texts "NaN" and "Infinity" for numbers.
        value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
    return value.alias(field.name)


def with_listing_fields(messages: DataFrame) -> DataFrame:
    """The messages with the typed listing fields in place of their value.

    A field that is missing or of an unfit JSON type is null and the rest of the
    record is kept; a value that is not a JSON object leaves all fields null.
    """
    value = F.col("value")
    parsed = F.when(is_json_object(value), F.from_json(value, _PARSED_SCHEMA, {"mode": "PERMISSIVE"}))
    others = [c for c in messages.columns if c != "value"]
    # A filter on a field would move below the parsing and parse the value again each time it names the field; none moves below an explode.
    return messages.select(*others, F.explode(F.array(parsed)).alias("_parsed")).select(
        *others, *[_typed_field(f) for f in MESSAGE_LISTING_SCHEMA.fields]
    )


def parse_listing_messages(messages: DataFrame) -> DataFrame:
    """Typed listing columns per message with a non-null value."""
    rows = messages.filter(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "value")
    return with_listing_fields(rows).withColumnRenamed("timestamp", "kafka_timestamp")


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Per UTC day: which fields the usable messages hold, with which JSON types, and how often.

    Listing fields that a message lacks count as missing, so on each day the
    messages of every listing field add up to all of them. Fields of an unfit type
    are read as null elsewhere; here such a change of format shows.
    """
    usable = messages.filter(is_json_object(F.col("value")))
    read = usable.select(utc_date("timestamp").alias("message_date"), F.from_json("value", "map<string, variant>").alias("held"))
    declared = F.array(*map(F.lit, LISTING_FIELDS))
    named = read.select("message_date", "held", F.explode(F.array_union(F.map_keys("held"), declared)).alias("field"))
    kind = F.when(F.map_contains_key("held", F.col("field")), json_type(F.try_element_at("held", "field"))).otherwise("missing")
    counts = named.groupBy("message_date", "field", kind.alias("json_type")).agg(F.count(F.lit(1)).alias("messages"))
    return counts.select("message_date", "field", "json_type", F.col("field").isin(LISTING_FIELDS).alias("declared"), "messages")


def resent_messages(messages: DataFrame) -> DataFrame:
    """Values carried by two or more messages, with their spread in time.

    Per (value, partition) first, then per value: the distinct partition
    count stays exact and each level combines map-side.
    """
    per_partition = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value", "partition")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    return (
        per_partition.groupBy("value")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count("partition").alias("partitions"),
            F.min("_first").alias("first_time"),
            F.max("_last").alias("last_time"),
        )
        .filter(F.col("copies") >= 2)
        .withColumn(
            "spread_seconds",
            (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(1e6),
        )
    )


def listing_messages_out(listings: DataFrame) -> DataFrame:
    """One JSON message per listing row: the 13 fields, nulls written as JSON null."""
    body = F.struct(*[F.col(f) for f in LISTING_FIELDS])
    return listings.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, fmt: str, options: dict | None = None, path: str | None = None) -> None:
    """Send messages (a `value` column) to a sink such as a message topic.

    Production passes fmt="kafka" with the broker and topic options; any
    other batch format works the same way (used for file-based handoff).
    """
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
