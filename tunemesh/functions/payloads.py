"""Encode and parse the JSON payloads of the feature and audio topics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tunemesh.functions.binary import bytes_to_text
from tunemesh.functions.columns import ColumnLike, as_column, let

# By default, the parser rejects strings longer than 20 million characters (about two minutes of CD audio).
UNLIMITED_JSON_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
# Overhead reserved for the file name and path, the field names and the broker's record header.
ENVELOPE_BYTES = 64 << 10
NON_STRING_JSON_PATTERN = r"(?s)\A(?:[-0-9][-+.0-9eE]*+|true|false|\[.*\]|\{.*\})\z"
STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unread",
}
_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
LONE_SURROGATE_PATTERN = rf"(?<!\\)((?:\\\\)*+)(?:{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"


def encode_feature_payload(file: ColumnLike, vector: ColumnLike) -> Column:
    """Encode `{"features": [...], "file": ...}` as UTF-8 JSON, with numbers at full precision."""
    return to_json(
        struct(as_column(vector).alias("features"), as_column(file).alias("file"))
    ).cast("binary")


def encode_audio_payload(file_name: ColumnLike, content: ColumnLike) -> Column:
    """Encode `{"file_name": ..., "audio_data": ...}` as UTF-8 JSON, with one character per byte of audio."""
    fields = struct(
        as_column(file_name).alias("file_name"),
        bytes_to_text(content).alias("audio_data"),
    )
    return to_json(fields).cast("binary")


def max_audio_message_bytes(file_bytes: int) -> int:
    """Return the worst-case message size for a file. JSON escapes a control character with up to six bytes."""
    return 6 * file_bytes + ENVELOPE_BYTES


def parse_json_object(payload: ColumnLike, **field_types: str) -> Column:
    """Parse the given fields into a struct, or return null unless the payload is exactly one valid UTF-8 JSON object.

    A `variant` preserves a value's JSON type, whereas a typed schema would coerce a number to a string. Variants cannot
    represent some values, such as objects with duplicate keys; that field and all later fields are then null.
    """
    return coalesce(
        *(
            _parse_single_object(payload, field_types, num_fields)
            for num_fields in range(len(field_types), -1, -1)
        )
    )


def extract_long_json_string(payload: ColumnLike, field: str, text: Column) -> Column:
    """Return `text` if the field is a JSON string, otherwise null.

    `text` is the field parsed as a string to avoid the variant size limit. Spark returns non-string values as raw JSON,
    so text that looks like such a value is parsed again to check its type.
    """
    validated_text = let(
        _parse_single_object(payload, {field: "variant"}, 1)[field], json_string
    )
    return when(text.rlike(NON_STRING_JSON_PATTERN), validated_text).otherwise(text)


def _parse_single_object(
    payload: ColumnLike, field_types: dict[str, str], num_fields: int
) -> Column:
    """Parse the first `num_fields` fields into a struct, setting the remaining fields to null.

    Return null unless the entire payload is one JSON object. Spark stops parsing after the first value, so the payload
    is wrapped in a two-element array. The second element is a sentinel containing the payload's hash, and is reached
    only if the object has no trailing content.
    """
    text = as_column(payload).cast("string")
    payload_hash = xxhash64(payload).cast("string")
    # Spark would decode a lone surrogate as a question mark, which is indistinguishable from a valid audio byte.
    sanitized = when(
        text.contains(r"\ud") | text.contains(r"\uD"),
        regexp_replace(text, LONE_SURROGATE_PATTERN, "$1\ufffd"),
    )
    wrapped = concat(
        lit('{"items":['),
        sanitized.otherwise(text),
        lit(',{"seal":"'),
        payload_hash,
        lit('"}]}'),
    )
    selected_fields = list(field_types)[:num_fields]
    fields_ddl = "".join(f", {name}: {field_types[name]}" for name in selected_fields)
    parsed = from_json(
        wrapped,
        f"items array<struct<seal: string{fields_ddl}>>, unread string",
        STRICT_JSON_OPTIONS | UNLIMITED_JSON_OPTIONS,
    )

    def unwrap(document: Column) -> Column:
        items = document["items"]
        is_fully_parsed = (
            document["unread"].isNull()
            & (size(items) == 2)
            & (get(items, 1)["seal"] == payload_hash)
        )
        record = get(items, 0)
        values = (
            (
                record[name]
                if name in selected_fields
                else lit(None).cast(field_types[name])
            ).alias(name)
            for name in field_types
        )
        return when(is_fully_parsed & record.isNotNull(), struct(*values))

    return when(is_valid_utf8(text), let(parsed, unwrap))


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return when(
        schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
