"""Strict parsing and formatting of metadata text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    bool_and,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tunemesh.functions.columns import ColumnLike, as_column

# The pattern a field must match for each type, narrowest type first. Eighteen digits always fit in a bigint.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
}
ID_PATTERN = r"\A[0-9]{1,18}\z"
DURATION_PATTERN = r"\A[0-9]{1,4}(:[0-5][0-9]){1,2}\z"
DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_id(text: ColumnLike) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    text = as_column(text)
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_field(text: ColumnLike, data_type: str) -> Column:
    """Parse text as a string, bigint, double, boolean or month/day/year date."""
    text = as_column(text)
    if data_type == "string":
        return text
    if data_type == "date":
        return when(
            text.rlike(DATE_PATTERN),
            regexp_replace(text, DATE_PATTERN, "$3-$1-$2").try_cast("date"),
        )
    return when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def infer_narrowest_type(text: ColumnLike) -> Column:
    """Build an aggregate that infers the narrowest type matching all non-null values, falling back to string."""
    text = as_column(text)
    candidate_types = (
        when(bool_and(text.rlike(pattern)), name)
        for name, pattern in TYPE_PATTERNS.items()
    )
    return coalesce(*candidate_types, lit("string"))


def duration_seconds(text: ColumnLike) -> Column:
    """Convert an `m:ss` or `h:mm:ss` duration to seconds."""
    text = as_column(text)
    seconds = aggregate(
        split(text, ":"),
        lit(0).cast("bigint"),
        lambda acc, part: acc * 60 + part.cast("bigint"),
    )
    return when(text.rlike(DURATION_PATTERN), seconds)


def tag_set(tags: ColumnLike) -> Column:
    """Parse comma-separated tags into a sorted, deduplicated array of trimmed, lowercase, non-empty tags."""
    normalized = transform(split(tags, ","), lambda tag: lower(trim(tag)))
    return sort_array(array_distinct(array_remove(normalized, "")))


def now_playing(title: ColumnLike, artist: ColumnLike) -> Column:
    return concat(title, lit(" by "), artist)


def format_neighbor_line(
    rank: ColumnLike, file: ColumnLike, distance: ColumnLike
) -> Column:
    return format_string("%d: %s with distance %.9f", rank, file, distance)
