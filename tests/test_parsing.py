"""Test parsing of dirty values. All malformed inputs here are synthetic."""

import json

from pyspark.sql import functions as F

from presswatch.functions.parsing import (
    parse_number,
    parse_thousands,
    parse_time,
    strip_text,
)
from presswatch.schemas import ENTRIES_TYPE, TABLE_SCHEMAS
from presswatch.sources.changes import decode_changes, from_kafka
from presswatch.sources.records import from_entries, to_entries


def assert_parses(spark, parse_expr, cases):
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", parse_expr).collect()) == cases


def test_parse_number(spark):
    valid = {" +1.5 ": 1.5, "5.": 5.0, "-.5e-1": -0.05, "1E3": 1000.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x1p3",
        "1 2",
        "1\n",
        "\t1",
    ]
    assert_parses(spark, parse_number("text"), valid | dict.fromkeys(invalid))


def test_parse_thousands(spark):
    assert_parses(
        spark,
        parse_thousands("text"),
        {"1.5K": 1500, "2 k": 2000, "7": 7, "K": None, "NaN": None},
    )


def test_parse_time(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024-1-1 0:0:0",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        " 2024-01-01 00:00:00",
        "0000-01-01 00:00:00",
    ]
    assert_parses(
        spark,
        F.unix_seconds(parse_time("text")),
        {"1970-01-02 00:00:01": 86_401} | dict.fromkeys(invalid),
    )


def test_strip_text_trims_unicode_whitespace(spark):
    assert_parses(
        spark,
        strip_text("text"),
        {"\N{NO-BREAK SPACE}\ta b\N{IDEOGRAPHIC SPACE} ": "a b", "  ": ""},
    )


def test_entries_round_trip_and_duplicate_fields_keep_first_value(spark):
    df = spark.createDataFrame([(0.1 + 0.2, None), (-1e-7, 1e22)], "a double, b double")
    assert (
        from_entries(to_entries(df, ["a", "b"]), ["a", "b"]).collect() == df.collect()
    )
    duplicates_df = spark.createDataFrame(
        [([("a", "1"), None, ("a", "2"), ("b", None), ("b", "3")],)],
        f"entries {ENTRIES_TYPE}",
    )
    assert from_entries(duplicates_df, ["a", "b"]).collect() == [(1, None)]


def decode(spark, messages):
    df = spark.createDataFrame(
        [(i, "f", None, text) for i, text in enumerate(messages)],
        TABLE_SCHEMAS["shot_changes"],
    )
    return decode_changes(df).withColumn("millis", F.unix_millis("shot_time")).collect()


def message(**document):
    return json.dumps({"payload": json.dumps({"fullDocument": document})})


def test_decode_accepts_only_well_formed_envelopes_with_a_document(spark):
    payloads = [
        '{"fullDocument": {"idx": "1"}',
        '{"fullDocument": {}} x',
        '{"fullDocument": {}, "cut',
        "[{}]",
        "5",
        "",
    ]
    payloads += [
        '{"fullDocument": null}',
        '{"fullDocument": [{}]}',
        '{"fullDocument": "{}"}',
        '{"fullDocument": ""}',
    ]
    payloads += ["{'fullDocument': {}}", {"fullDocument": {}}, None]
    invalid = [None, "", "{}", message()[:-1], message() + "}", f"[{message()}]"]
    invalid += [json.dumps({"payload": payload}) for payload in payloads]
    accepted, *rejected = decode(spark, [f" {message()}\n", *invalid])
    assert not accepted.rejected
    assert [(row.rejected, row.message) for row in rejected] == [
        (True, text) for text in invalid
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    times = [
        ({"$date": 1500}, 1500),
        (2, 2000),
        (-2, -2000),
        ("1970-01-01 00:00:03", 3000),
    ]
    times += [
        (raw, None)
        for raw in (
            "2",
            2.5,
            True,
            [2],
            {},
            {"$date": "x"},
            {"$date": 1.5},
            10**18,
            10**30,
            None,
        )
    ]
    readings = [(1.25, 1.25), (" 2 ", 2), (1e-9, 1e-9), (3, 3)]
    readings += [
        (raw, None) for raw in (True, "err", "", [1], {"a": 1}, float("nan"), None)
    ]

    rows = decode(
        spark, [message(shot_time=raw, idx="1", cycle_time=1) for raw, _ in times]
    )
    assert [(row.millis, row.idx, row.cycle_time) for row in rows] == [
        (millis, "1", 1) for _, millis in times
    ]
    rows = decode(
        spark,
        [
            message(cycle_time=raw, shot_number="x", filling_time=2)
            for raw, _ in readings
        ],
    )
    assert [(row.cycle_time, row.shot_number, row.filling_time) for row in rows] == [
        (v, None, 2) for _, v in readings
    ]


def test_kafka_records_decode_with_message_ids_that_identify_redeliveries(spark):
    positions = [("a", 0, 0), ("a", 0, 0), ("a", 0, 1), ("a", 1, 0), ("b", 0, 0)]
    rows = [(*position, None, message(idx="7").encode()) for position in positions]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    shots = decode_changes(from_kafka(spark.createDataFrame(rows, schema))).collect()
    assert [(shot.factory, shot.idx) for shot in shots] == [
        (topic, "7") for topic, _, _ in positions
    ]
    assert len({shot.message_id for shot in shots}) == len(set(positions))
