"""Build typed tables from CSV export blocks using a declared or inferred schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, get, posexplode

from tunemesh.functions.columns import string_array
from tunemesh.functions.text import TYPE_PATTERNS, infer_narrowest_type, parse_field
from tunemesh.operators.csv_records import parse_valid_records, unpivot_fields

RECORD_ORDER = ("exported_at", "export_id", "record_no")
VALUE_TYPES = (*TYPE_PATTERNS, "string")


def apply_declared_schema(blocks: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return valid records with the columns declared in `types`. Fields that cannot be cast become null."""
    typed_cols = (
        parse_field(col("texts")[i], types[name]).alias(name)
        for i, name in enumerate(types)
    )
    return parse_valid_records(blocks, list(types)).select(*RECORD_ORDER, *typed_cols)


def infer_column_types(blocks: DataFrame, skip: int = 0) -> dict[str, dict[str, str]]:
    """Infer the narrowest type of each column after the first `skip`, keyed by file name and column name.

    Only the schema is collected to the driver.
    """
    headers = blocks.select(
        "file_name", posexplode("header").alias("at", "column_name")
    ).where(col("at") >= skip)
    fields = unpivot_fields(blocks, "file_name", skip=skip).unionByName(
        headers.drop("at"), allowMissingColumns=True
    )
    types = {}
    for file_name, name, dtype in sorted(
        fields.groupBy(*fields.columns[:2]).agg(infer_narrowest_type("field")).collect()
    ):
        types.setdefault(file_name, {})[name] = dtype
    return types


def apply_inferred_schema(
    blocks: DataFrame, types: Mapping[str, str], id_name: str | None = None
) -> DataFrame:
    """Return valid records with their id (if `id_name` is set) and the typed columns last, in the order of `types`.

    `missing_columns` lists the indices of the columns absent from a record's export. Spark column names are
    case-insensitive, so colliding names get trailing underscores.
    """
    metadata_cols = {name: name for name in RECORD_ORDER} | (
        {id_name: "record_id"} if id_name else {}
    )
    metadata_cols["missing_columns"] = (
        "array_compact(transform(places, (at, number) -> if(at < 0, number, NULL)))"
    )
    names = list(metadata_cols)
    used_names = {"", *metadata_cols}
    for name in types:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    typed_cols = (
        f"try_cast(texts[{i}] AS {dtype})" for i, dtype in enumerate(types.values())
    )
    return (
        parse_valid_records(blocks, list(types))
        .selectExpr(*metadata_cols.values(), *typed_cols)
        .toDF(*names)
    )


def unpivot_typed_cells(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Unpivot the output of `apply_inferred_schema` to one row per record and column present in its export.

    Each value is stored in the `<type>_value` column for its type.
    """
    renamed = df.toDF(
        *df.columns[: -len(types)], *(f"value_{i}" for i in range(len(types)))
    )

    def build_value_array(target_type: str) -> str:
        values = (
            f"value_{i}" if dtype == target_type else "NULL"
            for i, dtype in enumerate(types.values())
        )
        return f"cast(array({', '.join(values)}) AS array<{target_type}>) AS {target_type}_value"

    value_cols = [f"{dtype}_value" for dtype in VALUE_TYPES]
    with_arrays = renamed.selectExpr(
        "export_id",
        "record_no",
        "missing_columns",
        *map(build_value_array, VALUE_TYPES),
    )
    cells = with_arrays.select(
        "*", posexplode(arrays_zip(*value_cols)).alias("at", "cell")
    )
    return cells.where("NOT array_contains(missing_columns, at)").select(
        "export_id",
        "record_no",
        get(string_array(types), "at").alias("column_name"),
        get(string_array(types.values()), "at").alias("column_type"),
        "cell.*",
    )
