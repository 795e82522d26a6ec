"""Read CSV metadata exports from the `metadata_files` table or a directory as independently parseable text.

Files in a directory can be arbitrarily large, so they are read in byte-range splits (`pieces`). A quoted line break
does not end a record, and a split alone does not show whether it starts inside quotes. Each split is therefore
scanned speculatively for both cases, and a window over the results resolves the actual quote state (Ge et al., 2019).
The splits are then aligned to record boundaries and read, each with a copy of its file's header.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lead,
    lit,
    lower,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemesh.functions.names import base_name
from tunemesh.operators.csv_records import (
    BYTE_ORDER_MARK,
    RECORD_PATTERN,
    first_field_pattern,
)
from tunemesh.sources.tables import read_table
from tunemesh.sources.tree import list_tree, open_root, qualify_root
from tunemesh.workspace import materialize, task_count

PIECE_BYTES = 4 << 20
PIECES_PER_TASK = range(1, 32)
SEARCH_BYTES = 1 << 16
_MARK = BYTE_ORDER_MARK.encode()
_RECORD = re.compile(RECORD_PATTERN.encode())
_LINE_END = re.compile(rb"[\r\n]")
# Scan result for the records starting in a split: first record offset, record count, index of the first record that
# ends a header, and final quote state.
_FINDINGS = (
    "struct<start: bigint, records: bigint, header_end: bigint, ends_quoted: boolean>"
)


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the byte offset of the first line starting at or after `offset`, or `limit` if none starts before it."""
    if not offset:
        return len(_MARK) if file.read_at(len(_MARK), 0) == _MARK else 0
    for start in range(offset - 1, limit, SEARCH_BYTES):
        if match := _LINE_END.search(file.read_at(SEARCH_BYTES, start)):
            return min(start + match.end(), limit)
    return limit


def _scan(header_end: re.Pattern, file: pa.NativeFile, piece: dict) -> dict:
    """Scan the lines starting in a split for both initial quote states, `outside` and `inside`."""
    limit = min(piece["offset"] + PIECE_BYTES, piece["size_bytes"])
    start = _find_line_start(file, piece["offset"], limit)
    stop = (
        _find_line_start(file, limit, piece["size_bytes"])
        if start < limit or not piece["offset"]
        else start
    )
    lines = file.read_at(stop - start, start)
    result = {"stop": stop}
    for quote_state, prefix in (("outside", b""), ("inside", b'"')):
        # The sentinel line parses as a separate record unless a quote is still open.
        text = prefix + lines + b"\nx"
        *starts, last_start = (record.start() for record in _RECORD.finditer(text))
        ends_quoted = last_start < len(text) - 1
        record_starts = (starts + [last_start] * ends_quoted)[len(prefix) :]
        result[quote_state] = {
            "start": start + record_starts[0] - len(prefix) if record_starts else None,
            "records": len(record_starts),
            "header_end": next(
                (
                    index
                    for index, pos in enumerate(record_starts)
                    if header_end.match(text, pos)
                ),
                None,
            ),
            "ends_quoted": ends_quoted,
        }
    return result


def _resolve_record_boundaries(scans: DataFrame) -> DataFrame:
    """Return each split's record-aligned `start` and `stop` offsets and its preceding header and data record counts."""
    by_offset = Window.partitionBy("relative_path").orderBy("offset")
    preceding = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_offset.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A split preserves the quote state, flips it, or resets it to a value independent of the initial state.
    flips = expr("int(outside.ends_quoted AND NOT inside.ends_quoted)")
    with_flips = scans.withColumn(
        "flips", coalesce(F.sum(flips).over(preceding), lit(0))
    )
    reset = expr(
        "if(outside.ends_quoted = inside.ends_quoted, int(inside.ends_quoted) + flips, NULL)"
    )
    starts_quoted = (
        coalesce(last(reset, ignorenulls=True).over(preceding), lit(0)) + col("flips")
    ) % 2 == 1
    resolved = with_flips.withColumn(
        "found", when(starts_quoted, col("inside")).otherwise(col("outside"))
    )
    pieces = resolved.select(
        "relative_path", "modified_at", "offset", "stop", "found.*"
    ).withColumns(
        {
            "before": F.sum("records").over(by_offset) - col("records"),
            "is_cut_off": last("ends_quoted").over(all_rows),
        }
    )
    bounds = {
        "file_end": F.max("stop").over(all_rows),
        "header_records": coalesce(
            F.min(expr("before + header_end + 1")).over(all_rows), lit(0)
        ),
    }
    non_empty = (
        pieces.withColumns(bounds)
        .where("records > 0")
        .withColumn("next", lead("start").over(by_offset))
    )
    # If a file ends inside quotes, read only the split with the unterminated record so it can be rejected downstream.
    return non_empty.where(
        "if(is_cut_off, next IS NULL, before + records >= header_records)"
    ).selectExpr(
        "relative_path",
        "modified_at",
        "start",
        "if(is_cut_off, stop, coalesce(next, file_end)) AS stop",
        "least(before, header_records) AS borrowed",
        "greatest(before - header_records, 0) AS skipped",
    )


def _read_split(file: pa.NativeFile, piece: dict) -> dict:
    """Read a split's records and prepend the header records it needs from the start of the file."""
    header, read_size = [], SEARCH_BYTES
    while 0 < piece["borrowed"] >= len(header) and read_size < 4 * (
        piece["stop"] + SEARCH_BYTES
    ):
        records = _RECORD.finditer(file.read_at(read_size, 0).removeprefix(_MARK))
        header = [record[0] for record in islice(records, piece["borrowed"] + 1)]
        read_size = 2 * read_size
    text = b"\n".join(
        [*header[:-1], file.read_at(piece["stop"] - piece["start"], piece["start"])]
    )
    return {"content": BYTE_ORDER_MARK + text.decode(errors="replace")}


def _map_splits(
    pieces: DataFrame, root: str, map_fn: Callable, added_columns_ddl: str
) -> DataFrame:
    """Call `map_fn` on each split with its open file and append the returned columns."""
    schema = StructType([*pieces.schema, *StructType.fromDDL(added_columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = open_root(root)
        for piece in (piece for batch in batches for piece in batch.to_pylist()):
            with filesystem.open_input_file(prefix + piece["relative_path"]) as file:
                yield pa.RecordBatch.from_pylist(
                    [piece | map_fn(file, piece)], arrow_schema
                )

    return pieces.mapInArrow(process_batches, schema)


def read_exports(
    spark: SparkSession,
    data_dir: str,
    file_names: Iterable[str] | None,
    root: str | None = None,
    header_end: str | None = None,
) -> DataFrame:
    """Return export_id, file_name, exported_at and content for each export, optionally filtered by base name.

    For files under `root`, export_id is a hash of the path and exported_at is the modification time. A file may
    produce one row per split, where `borrowed` counts the prepended header records and `skipped` counts the data
    records in earlier splits. The header is the first record or, if `header_end` is given, all records up to and
    including the first one that starts with that field.
    """
    name_filter = (
        lit(True) if file_names is None else col("file_name").isin(list(file_names))
    )
    if root is None:
        return read_table(spark, data_dir, "metadata_files").where(name_filter)
    files = (
        list_tree(spark, root)
        .withColumn("file_name", base_name("relative_path"))
        .where("size_bytes > 0")
    )
    files = files.where(
        lower("file_name").endswith(".csv") if file_names is None else name_filter
    )
    pieces = files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {PIECE_BYTES})) AS offset"
    )
    num_tasks = task_count(spark, pieces.count(), PIECES_PER_TASK)
    root = qualify_root(spark, root)
    scan = partial(
        _scan,
        re.compile(first_field_pattern(header_end).encode() if header_end else b""),
    )
    repartitioned = pieces.repartition(num_tasks, "relative_path", "offset")
    scans = _map_splits(
        repartitioned,
        root,
        scan,
        f"stop bigint, outside {_FINDINGS}, inside {_FINDINGS}",
    )
    aligned = materialize(_resolve_record_boundaries(scans)).repartition(
        num_tasks, "relative_path", "start"
    )
    return _map_splits(aligned, root, _read_split, "content string").select(
        shiftrightunsigned(xxhash64("relative_path"), 1).alias("export_id"),
        base_name("relative_path").alias("file_name"),
        col("modified_at").alias("exported_at"),
        "content",
        "borrowed",
        "skipped",
    )
