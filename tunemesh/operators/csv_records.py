"""Parse CSV exports into records using Spark's built-in regex functions.

Spark's CSV reader expects one header for all files and silently repairs malformed records. Here each export has its own
header, and each invalid record is returned with a rejection reason. Exports are first split into *blocks* of records
that share one copy of the header, so casting and writing run in parallel and columns are not looked up per record.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from tunemesh.functions.columns import (
    with_pushdown_barrier,
    first_match,
    string_array,
    let,
)
from tunemesh.functions.text import parse_id

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# RFC 4180, where a quote opens only at the start of a field. Possessive quantifiers keep matching time linear
# and stack depth constant, regardless of field length.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+'
COMPLETE_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# An unclosed quote consumes the rest of the file, so only the last record can be incomplete.
LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*+"
RECORDS_PER_BLOCK = 250
EXPORT_COLUMNS = ("export_id", "file_name", "exported_at")
REJECT_COLUMNS = ("export_id", "file_name", "record_no", "reason", "record")


def first_field_pattern(field: str) -> str:
    """Return a regex that matches the start of a record whose first field is `field`."""
    return rf'("?){re.escape(field)}\1(?![^,\r\n])'


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return when(
            field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
        ).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1),
        unquote,
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def deduplicate_column_names(header: Column) -> Column:
    """Name blank columns by position, and give duplicate names the first unused suffix (.1, .2 and so on)."""

    def append_unique(seen: Column, name: Column) -> Column:
        suffixed = transform(
            sequence(lit(1), size(seen)), lambda suffix: concat_ws(".", name, suffix)
        )
        unique_name = when(
            array_contains(seen, name), array_except(suffixed, seen)[0]
        ).otherwise(name)
        return concat(seen, array(unique_name))

    names = transform(
        header,
        lambda name, i: when(name == "", concat(lit("Unnamed: "), i)).otherwise(name),
    )
    return aggregate(names, string_array([]), append_unique)


def _split_files(exports: DataFrame) -> DataFrame:
    """Add `is_whole` and `records` (the non-blank lines). A file with an unclosed quote is kept as a single record."""
    content = col("content")
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    offset_cols = (
        name if name in exports.columns else expr(f"0L AS {name}")
        for name in ("borrowed", "skipped")
    )
    lines = with_pushdown_barrier(regexp_extract_all(text, lit(RECORD_PATTERN), 0))
    files = exports.select(*EXPORT_COLUMNS, *offset_cols, lines.alias("lines"))
    is_complete = coalesce(
        try_element_at("lines", lit(-1)).rlike(COMPLETE_RECORD_PATTERN), lit(True)
    )
    records = expr(r"if(is_whole, lines, array(array_join(lines, '\n')))")
    return (
        files.withColumn("is_whole", with_pushdown_barrier(is_complete))
        .withColumn("records", records)
        .drop("lines")
    )


def _split_into_blocks(
    files: DataFrame, num_header_records: Column, id_index: Column, file_errors: dict
) -> DataFrame:
    """Split the records after the header into blocks. Files that fail validation keep their header records too."""
    metadata_cols = {
        "file_fault": first_match({"unclosed_quote": ~col("is_whole")} | file_errors),
        "header_records": num_header_records,
        "id_place": id_index.cast("int"),
    }
    start = "if(file_fault IS NULL, header_records, if(is_whole, int(borrowed), 0))"
    block = f"struct(skipped + at AS first_no, slice(records, at + 1, {RECORDS_PER_BLOCK}) AS block)"
    split_expr = f"inline(transform(sequence({start}, greatest(size(records), {start}), {RECORDS_PER_BLOCK}), at -> {block}))"
    blocks = files.withColumns(metadata_cols).selectExpr(
        *EXPORT_COLUMNS, "header", "id_place", "file_fault", split_expr
    )
    return blocks.repartition("export_id", "first_no")


def single_header_blocks(
    exports: DataFrame, id_columns: Mapping[str, str]
) -> DataFrame:
    """Split exports with a single header row into blocks.

    `id_columns` maps file names to their required id column. The headers of all other files are passed through
    `deduplicate_column_names`.
    """
    header = when(col("is_whole"), split_fields(get("records", 0)))
    files = _split_files(exports).withColumn("header", with_pushdown_barrier(header))
    id_cases = (
        when(col("file_name") == name, column) for name, column in id_columns.items()
    )
    id_column = coalesce(*id_cases, lit(None).cast("string"))
    renamed = when(
        id_column.isNull(), deduplicate_column_names(col("header"))
    ).otherwise(col("header"))
    return _split_into_blocks(
        files.withColumn("header", renamed),
        lit(1),
        array_position("header", id_column) - 1,
        {},
    )


def multi_header_blocks(exports: DataFrame, id_column: str) -> DataFrame:
    """Split exports with a multi-row header into blocks.

    The header ends before the first record that starts with `id_column`. Each column name is its header fields, top to
    bottom, joined with dots.
    """
    id_matches = transform(
        "records", lambda record: record.rlike(rf"\A{first_field_pattern(id_column)}")
    )
    files = _split_files(exports).withColumn(
        "levels",
        with_pushdown_barrier(array_position(id_matches, True).cast("int") - 1),
    )
    header_rows = transform(
        F.slice("records", 1, greatest("levels", lit(0))), split_fields
    )

    def flatten_header(rows: Column) -> Column:
        return transform(
            get(rows, 0),
            lambda _, i: array_join(transform(rows, lambda row: get(row, i)), ".", ""),
        )

    with_header = files.withColumn(
        "header", with_pushdown_barrier(let(header_rows, flatten_header))
    )
    return _split_into_blocks(
        with_header, col("levels") + 1, lit(0), {"no_header": col("levels") < 1}
    )


def parse_records(blocks: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per record with its export metadata, header, record_no, record, fields, record_id and `reason`.

    `reason` is null for valid records. `places` holds the field index of each of `columns`, or -1 if absent, and
    `texts` holds the corresponding values, null if empty or missing.
    """
    field_indices = transform(
        string_array(columns),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    records = (
        blocks.withColumns({"places": field_indices, "width": size("header")})
        .selectExpr("* EXCEPT (block)", "posexplode(block) AS (place, record)")
        .withColumn(
            "fields",
            with_pushdown_barrier(
                when(isnull("file_fault"), split_fields(col("record")))
            ),
        )
    )
    record_id = parse_id(get("fields", "id_place"))
    errors = {
        "field_count": size("fields") != col("width"),
        "bad_id": isnotnull("id_place") & record_id.isNull(),
    }
    return records.select(
        *EXPORT_COLUMNS,
        "header",
        "places",
        "record",
        "fields",
        expr("first_no + place AS record_no"),
        expr(
            "transform(places, at -> if(get(fields, at) = '', NULL, get(fields, at))) AS texts"
        ),
        record_id.alias("record_id"),
        coalesce("file_fault", first_match(errors)).alias("reason"),
    )


def parse_valid_records(blocks: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return parse_records(blocks, columns).where("reason IS NULL")


def unpivot_fields(
    blocks: DataFrame, *id_cols: str | Column, skip: int = 0
) -> DataFrame:
    """Unpivot valid records to `id_cols`, column_name and field (null if empty), omitting the first `skip` columns."""
    exploded = parse_valid_records(blocks).select(
        *id_cols, posexplode(arrays_zip("header", "fields"))
    )
    output_cols = {
        "column_name": col("col.header"),
        "field": nullif(col("col.fields"), lit("")),
    }
    return (
        exploded.where(col("pos") >= skip).withColumns(output_cols).drop("pos", "col")
    )


def rejected(blocks: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid record or file, for quarantine."""
    return parse_records(blocks).where("reason IS NOT NULL").select(*REJECT_COLUMNS)
