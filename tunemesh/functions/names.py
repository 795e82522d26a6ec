"""Conversions between the three track identifiers: ID, base name and path."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    substring_index,
    when,
)

from tunemesh.functions.columns import ColumnLike, as_column
from tunemesh.functions.text import parse_id

MP3 = (".mp3",)
AUDIO_EXTENSIONS = (".mp3", ".wav")


def has_suffix(path: ColumnLike, suffixes: Sequence[str]) -> Column:
    """Check whether the path ends with any of the suffixes (case-sensitive)."""
    return reduce(
        operator.or_,
        (as_column(path).endswith(suffix) for suffix in suffixes),
        lit(False),
    )


def base_name(path: ColumnLike) -> Column:
    return substring_index(path, "/", -1)


def folder_of(path: ColumnLike) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return left(as_column(path), length(path) - length(base_name(path)) - 1)


def stem(path: ColumnLike) -> Column:
    """Return the base name without its last extension."""
    return regexp_replace(base_name(path), r"\.[^.]*\z", "")


def feature_key(path: ColumnLike) -> Column:
    """Return a recording's feature store key, which is independent of its audio format."""
    return concat(stem(path), lit(".mp3"))


def track_id_of(path: ColumnLike) -> Column:
    """Parse the file stem as a track ID, or return null if it is not a valid ID."""
    return parse_id(stem(path))


def padded_id(track_id: ColumnLike) -> Column:
    """Zero-pad the ID to at least six characters without truncating longer IDs."""
    id_col = as_column(track_id)
    id_string = id_col.cast("string")
    # format_string is much slower than lpad, so use it only for negative IDs.
    return (
        when(id_col < 0, format_string("%06d", id_col))
        .when(id_col < 100_000, lpad(id_string, 6, "0"))
        .otherwise(id_string)
    )


def track_file_name(track_id: ColumnLike) -> Column:
    """Return the canonical base name of a track."""
    return concat(padded_id(track_id), lit(".mp3"))
