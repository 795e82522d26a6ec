"""Fuzz tests on synthetic data: corrupt input parses as it does with the standard library and never fails a job."""

import csv
import io
import json
import math
import random

import numpy as np

from tests.odd_rows import START_TIME
from tests.support import assert_same_rows
from tunemesh.operators.csv_records import parse_records, single_header_blocks
from tunemesh.operators.messages import parse_audio_messages, parse_feature_messages
from tunemesh.schemas import TABLE_SCHEMAS
from tunemesh.workspace import literal_table


def corrupt_bytes(
    data: bytes,
    fragments: list[bytes],
    rng: random.Random,
    max_offset: int | None = None,
) -> bytes:
    for _ in range(rng.randint(1, 3)):
        offset = rng.randrange((max_offset or len(data)) + 1)
        data = (
            data[:offset]
            + rng.choice(fragments)
            + data[offset + rng.choice([0, 1, 1, 4]) :]
        )
    return data


def reference_parse_payload(payload: bytes) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        message = json.loads(
            payload.decode(), parse_constant=reject_constant, parse_int=float
        )
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "malformed", None
    if not isinstance(message.get("file"), str):
        return "bad_name", None
    match message.get("features"):
        case [float(feature)] if math.isfinite(feature):
            return None, feature
    return "bad_data", None


def test_fuzzed_message_parsing_matches_stdlib(spark):
    rng = random.Random(1)
    valid_payload = (
        b'{"features": [0.25], "run": {"no": [3, null]}, "file": "a\\n.mp3"}'
    )
    fragments = [
        b"",
        b"NaN",
        b"true",
        b"/**/",
        b"1e400",
        *(bytes([code]) for code in b" \t\n\x00\xff{}[]\",:\\'+-.0e"),
    ]
    payloads = [corrupt_bytes(valid_payload, fragments, rng) for _ in range(20_000)]
    parsed_df = parse_feature_messages(
        literal_table(spark, enumerate(payloads), "number int, msg_value binary")
    )
    expected = [
        (index, *reference_parse_payload(payload))
        for index, payload in enumerate(payloads)
    ]
    assert_same_rows(
        parsed_df.selectExpr("number", "reason", "if(reason IS NULL, feature, NULL)"),
        expected,
        0,
    )


def test_reject_reason_identifies_field_with_wrong_type(spark):
    def get_reject_reasons(parse, *payloads: str) -> list:
        messages_df = literal_table(
            spark, [(payload.encode(),) for payload in payloads], "msg_value binary"
        )
        return [row.reason for row in parse(messages_df).collect()]

    duplicate_keys = '{"a": 1, "a": 2}'
    feature_payloads = (
        f'{{"file": "a", "features": {duplicate_keys}}}',
        f'{{"file": {duplicate_keys}, "features": [1]}}',
    )
    assert get_reject_reasons(parse_feature_messages, *feature_payloads) == [
        "bad_data",
        "bad_name",
    ]
    values = ["-1.5e3", "true", '[1, "x"]', duplicate_keys]
    audio_payloads = [
        f'{{"file_name": "a", "audio_data": {value}}}'
        for value in [*values, *map(json.dumps, values)]
    ]
    assert (
        get_reject_reasons(parse_audio_messages, *audio_payloads)
        == ["bad_data"] * 4 + [None] * 4
    )


def test_fuzzed_csv_parsing_matches_stdlib(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('ab,,""\n\r \\\x85 ', k=rng.randrange(30)))
        for _ in range(5_000)
    ]
    expected = []
    for export_id, text in enumerate(texts):
        *records, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        expected += (
            [(export_id, fields) for fields in records[1:]]
            if last_record == ["end"]
            else [(export_id, None)]
        )
    rows = [
        (export_id, "a.csv", START_TIME, text) for export_id, text in enumerate(texts)
    ]
    records = parse_records(
        single_header_blocks(
            literal_table(spark, rows, TABLE_SCHEMAS["metadata_files"]), {"a.csv": "a"}
        )
    )
    assert_same_rows(records.select("export_id", "fields"), expected)
