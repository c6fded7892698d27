"""Raw message streams: envelope, attributes, event time, de-duplication, parsing.

A message is ``message_id, publish_time, attributes MAP<STRING,STRING>,
payload BINARY``.  Any transport that can be projected to this envelope will
do; here messages are Parquet files read as a batch or with ``readStream``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.json import with_json_text_fields
from eventflow.functions.time import parse_instant_or_millis
from eventflow.operators.arrival import arrival_key
from eventflow.toll.rules import INVALID_JSON



def attributes_or_empty() -> Column:
    """The attribute map, with a null map read as empty."""
    return F.coalesce(F.col("attributes"), F.create_map().cast("map<string,string>"))


def attribute(name: str) -> Column:
    """One attribute by exact name, null when missing."""
    return F.try_element_at(attributes_or_empty(), F.lit(name))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message id once: copies with the same id are redeliveries."""
    return messages.dropDuplicates(["message_id"])


def event_time_from_attribute(messages: DataFrame, name: str | None) -> DataFrame:
    """Add ``event_time`` and ``valid`` from a named time attribute.

    The attribute holds epoch milliseconds or an ISO-8601 instant; a missing
    or invalid one gives a null time and ``valid`` false.  With no name the
    publish time is used.
    """
    if name is None:
        return messages.withColumn("event_time", F.col("publish_time")).withColumn("valid", F.lit(True))
    parsed = parse_instant_or_millis(attribute(name))
    return messages.withColumn("event_time", parsed).withColumn("valid", parsed.isNotNull())


def dedup_by_id_attribute(messages: DataFrame, name: str = "id") -> DataFrame:
    """Keep the first arrival among messages sharing the id attribute.

    Messages without the attribute are kept once per message id.  The frame
    must carry the arrival order (``operators.arrival.with_arrival_order``).
    ``min_by`` is a hash aggregate with map-side combining, so no sort of the
    whole stream is needed.
    """
    key = F.coalesce(
        F.concat(F.lit("a:"), attribute(name)), F.concat(F.lit("m:"), F.col("message_id").cast("string"))
    )
    columns = [c for c in messages.columns]
    first = (
        messages.withColumn("_dedup_key", key)
        .groupBy("_dedup_key")
        .agg(F.min_by(F.struct(*columns), arrival_key()).alias("_first"))
    )
    return first.select("_first.*")


def parse_json_messages(
    messages: DataFrame,
    fields: Sequence[str],
    time_attribute: str | None,
    keep: Sequence[str] = ("message_id", "publish_time", "attributes", "payload"),
) -> DataFrame:
    """Parse payloads as one JSON object of text fields, keeping failures.

    Adds ``event_time``, the fields (null on failure) and ``error``:
    'invalid json' for a payload that is not UTF-8 JSON holding one object
    with every field present as a string, number or boolean; else, with a
    ``time_attribute``, 'invalid <name> attribute' when that attribute is not
    epoch milliseconds or an ISO-8601 instant.  ``event_time`` is the
    attribute when valid, else the publish time.
    """
    parsed = with_json_text_fields(messages, F.col("payload").cast("string"), fields)
    ok = F.col("_json_ok")
    if time_attribute is not None:
        parsed = parsed.withColumn("_attr_time", parse_instant_or_millis(attribute(time_attribute)))
        error = F.when(~ok, F.lit(INVALID_JSON)).when(
            F.col("_attr_time").isNull(), F.lit(f"invalid {time_attribute} attribute")
        )
    else:
        parsed = parsed.withColumn("_attr_time", F.lit(None).cast("timestamp"))
        error = F.when(~ok, F.lit(INVALID_JSON))
    base = [F.col(c) if c != "attributes" else attributes_or_empty().alias("attributes") for c in keep]
    return parsed.select(
        *base,
        F.coalesce(F.col("_attr_time"), F.col("publish_time")).alias("event_time"),
        *[F.col(name) for name in fields],
        error.alias("error"),
    )


def parse_typed_messages(messages: DataFrame, schema: T.StructType, required: Sequence[str]) -> DataFrame:
    """Read JSON payloads against a typed schema; a bad or incomplete body sets ``error``."""
    text = F.col("payload").cast("string")
    body = F.from_json(
        text, schema,
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"},
    )
    error = F.when(~F.is_valid_utf8(text) | body.isNull(), F.lit(INVALID_JSON))
    for name in required:
        error = error.when(body[name].isNull(), F.lit(f"missing field {name}"))
    return messages.select(*[body[f.name].alias(f.name) for f in schema.fields], error.alias("error"))
