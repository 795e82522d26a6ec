"""Unit tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tunemesh.functions import binary, matrices, names, numbers, payloads, text
from tunemesh.operators.documents import rescale_documents, with_mean
from tunemesh.operators.messages import parse_audio_messages, parse_feature_messages
from tunemesh.schemas import MATRIX_COLUMNS
from tunemesh.workspace import literal_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type: str, *values) -> list:
        df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
        return df.select(column_fn("value")).toArrow().column(0).to_pylist()

    return evaluate


def test_extracts_folder_and_feature_key_from_path(apply):
    paths = ("000/000002.mp3", "a.b/x.v2.wav", "plain", "7.mp3\n", "/.mp3")
    assert apply(names.folder_of, "string", *paths) == ["000", "a.b", "", "", ""]
    assert apply(names.feature_key, "string", *paths) == [
        "000002.mp3",
        "x.v2.mp3",
        "plain.mp3",
        "7.mp3",
        ".mp3",
    ]


def test_track_id_accepts_only_ascii_digits(apply):
    file_names = (
        "007.mp3",
        "+7.mp3",
        " 7.mp3",
        "7\n.mp3",
        "٧.mp3",
        "9" * 18 + ".mp3",
        "1" * 19 + ".mp3",
    )
    assert apply(names.track_id_of, "string", *file_names) == [
        7,
        None,
        None,
        None,
        None,
        10**18 - 1,
        None,
    ]


def test_padded_id_does_not_truncate(apply):
    assert apply(names.padded_id, "bigint", 0, 99999, 1234567, -4, None) == [
        "000000",
        "099999",
        "1234567",
        "-00004",
        None,
    ]


def test_parses_durations_dates_and_tags(apply):
    assert apply(
        text.duration_seconds, "string", "3:05", "1:02:03", "3:60", "3:5", "a:00"
    ) == [185, 3723, None, None, None]
    assert apply(
        lambda value: text.parse_field(value, "date"),
        "string",
        "2/29/2024",
        "2/30/2024",
    ) == [date(2024, 2, 29), None]
    assert apply(text.tag_set, "string", "Rock, pop,,ROCK ,\tx", None) == [
        ["\tx", "pop", "rock"],
        None,
    ]


def test_chunks_concatenate_to_original_content(apply):
    content = bytes(range(250)) * 10
    chunks, empty_result = apply(
        lambda value: binary.chunks(value, 1024), "binary", content, b""
    )
    assert [len(chunk) for chunk in chunks] == [1024, 1024, 452]
    assert (b"".join(chunks), empty_result) == (content, [])


def test_matrix_rows_scale_independently_and_mean_weights_values_equally(spark):
    raw_df = literal_table(
        spark,
        [([[-5, 5, 5], [7, 7, 7]], [[100, 300, 200]], [[0.2, 0.1, 0.1]])],
        MATRIX_COLUMNS,
    )
    scaled_df = rescale_documents(raw_df)
    assert tuple(with_mean(scaled_df).first()) == (
        [[0, 1, 1], [0, 0, 0]],
        [[0, 1, 0.5]],
        [[1, 0, 0]],
        0.375,
    )
    assert rescale_documents(scaled_df).collect() == scaled_df.collect()


def test_scaling_preserves_nulls_and_infinities(apply):
    matrix = [[2.0, None, float("inf"), 4.0], None, []]
    assert apply(matrices.scale_rows, "array<array<double>>", matrix) == [
        [[0.0, None, float("inf"), 1.0], None, []]
    ]


def test_transpose_swaps_axes(apply):
    assert apply(
        matrices.transpose, "array<array<double>>", [[1, 2, 3], [4, 5, 6]], [[]]
    ) == [[[1, 4], [2, 5], [3, 6]], []]


def test_min_max_scale_does_not_clip_and_returns_half_for_equal_bounds(apply):
    assert apply(
        lambda value: numbers.min_max_scale(col(value), lit(1.0), lit(3.0)),
        "double",
        0.0,
        2.0,
        7.0,
    ) == [-0.5, 0.5, 3.0]
    assert apply(
        lambda value: numbers.min_max_scale(col(value), lit(1.0), lit(1.0)),
        "double",
        9.0,
    ) == [0.5]


def test_payload_round_trip_is_lossless(spark):
    name = 'é "😀"\n.mp3'
    content = bytes(range(256))
    feature = 0.1 + 0.2
    df = literal_table(
        spark,
        [(name, content, [feature])],
        "name string, content binary, vector array<double>",
    )
    audio_row = parse_audio_messages(
        df.select(payloads.encode_audio_payload("name", "content").alias("msg_value"))
    ).first()
    feature_row = parse_feature_messages(
        df.select(payloads.encode_feature_payload("name", "vector").alias("msg_value"))
    ).first()
    assert (
        audio_row.file_name,
        audio_row.content,
        feature_row.file,
        feature_row.feature,
    ) == (name, content, name, feature)


def test_audio_data_rejects_escaped_code_points_above_255(spark):
    # Synthetic payloads: an escaped surrogate pair, a lone surrogate, and a backslash followed by literal text.
    texts = (r"😀", r"a\uD800", r"\\ud800")
    rows = [
        (f'{{"file_name": "a", "audio_data": "{data}"}}'.encode(),) for data in texts
    ]
    parsed_df = parse_audio_messages(literal_table(spark, rows, "msg_value binary"))
    assert [(row.reason, row.content) for row in parsed_df.collect()] == [
        ("bad_data", None)
    ] * 2 + [(None, rb"\ud800")]
