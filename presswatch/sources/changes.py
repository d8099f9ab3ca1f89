"""Decode change data capture (CDC) messages: JSON envelopes whose `payload` is a JSON string with a shot document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.parsing import parse_number, parse_time
from presswatch.functions.times import from_epoch
from presswatch.schemas import SENSORS, columns_ddl

_TEXT_FIELDS = ("idx", "machine_name", "additional_info_1", "additional_info_2")

# Read fields as string or variant first. Both accept any JSON value, so a malformed field cannot invalidate its row.
_DOCUMENT_SCHEMA = f"struct<{columns_ddl((*_TEXT_FIELDS, 'shot_number', *SENSORS), 'string')}, shot_time variant>"


def _parse_strict_json_object(json_text: Column, fields_ddl: str) -> Column:
    """Parse a string into a struct, returning null unless it is exactly one JSON object.

    `from_json` returns partial results for truncated input and ignores trailing content. Wrapping the input detects
    both cases, because the parser fails before it reaches the final `complete` marker.
    """
    wrapped = F.concat(F.lit('{"body":'), json_text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped,
        f"body struct<{fields_ddl}>, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    return F.get(F.filter(F.array(parsed), lambda wrapper: wrapper["complete"]), 0)[
        "body"
    ]


def _parse_bigint(json_expr: str) -> Column:
    digits = rf"regexp_extract({json_expr}, r'^ *([+-]?[0-9]+)(\.0*)? *\z')"
    return F.expr(f"try_cast(nullif({digits}, '') AS bigint)")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to change messages, using the topic name as the factory."""
    return records.selectExpr(
        "xxhash64(topic, partition) ^ offset AS message_id",
        "topic AS factory",
        "timestamp AS sent_at",
        "CAST(value AS string) AS message",
    )


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode each message into a typed row.

    Rows without a document are flagged as `rejected`. Only rejected rows retain the raw `message`.
    """
    payload_text = F.expr(
        "if(schema_of_variant(payload) = 'STRING', CAST(payload AS string), NULL)"
    )
    parsed = messages.withColumn(
        "payload",
        _parse_strict_json_object(F.col("message"), "payload variant")["payload"],
    )
    parsed = parsed.withColumn(
        "document",
        _parse_strict_json_object(payload_text, f"fullDocument {_DOCUMENT_SCHEMA}")[
            "fullDocument"
        ],
    )
    # Timestamps arrive as {"$date": milliseconds}, integer epoch seconds or strings.
    time_columns = {
        "millis": _parse_bigint(
            """to_json(try_variant_get(document.shot_time, '$["$date"]'))"""
        ),
        "seconds": _parse_bigint("to_json(document.shot_time)"),
        "text": F.expr("try_cast(document.shot_time AS string)"),
    }
    shot_time = F.coalesce(
        from_epoch(F.col("millis"), 1000),
        from_epoch(F.col("seconds")),
        parse_time("text"),
    )
    is_rejected = F.col("document").isNull()
    return parsed.withColumns(time_columns).select(
        "message_id",
        "factory",
        "sent_at",
        is_rejected.alias("rejected"),
        F.when(is_rejected, F.col("message")).alias("message"),
        *(f"document.{name}" for name in _TEXT_FIELDS),
        _parse_bigint("document.shot_number").alias("shot_number"),
        shot_time.alias("shot_time"),
        *(parse_number(f"document.{sensor}").alias(sensor) for sensor in SENSORS),
    )
