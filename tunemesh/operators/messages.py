"""Validate and decode broker messages, batch or streaming. Invalid messages get a `reason` instead of raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    transform,
    when,
)

from tunemesh.functions.binary import text_to_bytes
from tunemesh.functions.columns import with_pushdown_barrier, first_match
from tunemesh.functions.numbers import is_finite
from tunemesh.functions.payloads import (
    json_number,
    parse_json_object,
    json_string,
    extract_long_json_string,
)


def _with_reject_reason(parsed: DataFrame, name_col: str, data_col: str) -> DataFrame:
    reject_conditions = {
        "empty": coalesce(octet_length("msg_value"), lit(0)) == 0,
        "malformed": isnull("payload"),
        "bad_name": isnull(name_col),
        "bad_data": isnull(data_col),
    }
    validated = parsed.withColumn(
        "reason", with_pushdown_barrier(first_match(reject_conditions))
    ).drop("payload")
    return validated.withColumn(
        "msg_value", when(isnotnull("reason"), col("msg_value"))
    )


def _parse_single_number(array: Column) -> Column:
    items = array.try_cast("array<variant>")
    return when(
        array_size(items) == 1,
        get(F.filter(transform(items, json_number), is_finite), 0),
    )


def parse_feature_messages(messages: DataFrame) -> DataFrame:
    """Add `file`, `feature` (a single finite number) and `reason`. Only invalid messages keep their `msg_value`."""
    payload = parse_json_object("msg_value", file="variant", features="variant")
    parsed = messages.withColumn("payload", with_pushdown_barrier(payload))
    fields = {
        "file": json_string(col("payload.file")),
        "feature": _parse_single_number(col("payload.features")),
    }
    return _with_reject_reason(parsed.withColumns(fields), "file", "feature")


def parse_audio_messages(messages: DataFrame) -> DataFrame:
    """Add `file_name`, `content` (the audio bytes) and `reason`. Only invalid messages keep their `msg_value`."""
    payload = parse_json_object("msg_value", file_name="variant", audio_data="string")
    encoded_audio = extract_long_json_string(
        "msg_value", "audio_data", col("payload.audio_data")
    )
    parsed = messages.withColumn("payload", with_pushdown_barrier(payload)).withColumn(
        "text", with_pushdown_barrier(encoded_audio)
    )
    fields = {
        "file_name": json_string(col("payload.file_name")),
        "content": text_to_bytes("text"),
    }
    return _with_reject_reason(
        parsed.withColumns(fields).drop("text"), "file_name", "content"
    )
