"""Jobs that inspect, validate, export and repair the feature store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    stack,
)

from tunemesh.functions.columns import with_pushdown_barrier
from tunemesh.functions.matrices import (
    finite_values,
    frame_count,
    has_standard_rows,
    is_rectangular,
    scale_rows,
    stacked,
    value_count,
)
from tunemesh.functions.numbers import is_finite, total
from tunemesh.operators.documents import (
    STATUSES,
    rescale_documents,
    with_mean,
    with_status,
)
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import first_per_key, split_by_id_range, seeded_sample
from tunemesh.schemas import FEATURE_DOCS_SCHEMA, MATRIX_NAMES, MFCC_ROWS
from tunemesh.sources.keyed import MergedTable
from tunemesh.sources.stored import StoredTable, publish_table, write_run_report
from tunemesh.sources.tables import read_table
from tunemesh.workspace import (
    run_concurrently,
    observe_metrics,
    scratch_folder,
    ensure_parallelism,
)

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _explode_matrix_rows(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per matrix row, with columns `keep_cols`, feature (the matrix name), coefficient and row."""
    unpivot_expr = stack(
        lit(len(MATRIX_NAMES)),
        *(arg for name in MATRIX_NAMES for arg in (lit(name), name)),
    )
    matrices = documents.select(*keep_cols, unpivot_expr.alias("feature", "matrix"))
    return matrices.select(
        *keep_cols, "feature", posexplode("matrix").alias("coefficient", "row")
    )


def feature_store_preview(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return the first `size` documents by doc_id with the shape of their MFCC matrix."""
    shapes = read_table(spark, data_dir, "feature_docs").select(
        "doc_id",
        "file",
        array_size("mfcc").alias("mfcc_rows"),
        frame_count("mfcc").alias("frames"),
    )
    return shapes.orderBy("doc_id").limit(size)


def sample_query_tracks(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a deterministic uniform sample of stored files as search queries. A larger sample extends a smaller one."""
    files = (
        read_table(spark, data_dir, "feature_docs").select("file").dropna().distinct()
    )
    return seeded_sample(files, "file", size, seed).select("draw_no", "file")


def feature_store_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    table_format: str = "parquet",
    append: bool = False,
) -> DataFrame:
    """Export the store to JSON, load it into a columnar table, and return row and value counts per document.

    Invalid values and full numeric precision are preserved. Both outputs are overwritten unless `append` is set.
    """
    output = output or scratch_folder(spark, "roundtrip")
    batch = ensure_parallelism(read_table(spark, data_dir, "feature_docs"), "doc_id")
    for file_format in dict.fromkeys(("json", table_format)):
        table = StoredTable(
            spark,
            f"{output}/feature_docs_{file_format}",
            FEATURE_DOCS_SCHEMA,
            file_format,
        )
        (table.append if append else table.replace)(batch)
        batch = table.read(table.parts()[-1:])
    matrices = array_compact(array(*MATRIX_NAMES))
    rows = table.read().select(
        "doc_id",
        "file",
        (len(MATRIX_NAMES) - F.size(matrices)).alias("null_matrices"),
        flatten(matrices).alias("rows"),
    )
    values = rows.withColumn("entries", flatten(array_compact("rows"))).withColumn(
        "finite", finite_values("entries")
    )
    return values.select(
        "doc_id",
        "file",
        "null_matrices",
        F.size("rows").cast("bigint").alias("matrix_rows"),
        F.size("finite").cast("bigint").alias("finite_values"),
        (F.size("entries") - F.size("finite")).cast("bigint").alias("other_values"),
        aggregate("finite", lit(0.0), lambda acc, value: acc + F.abs(value)).alias(
            "abs_total"
        ),
    )


def feature_store_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report each document's first failed check, flag duplicate files, and write failures to `feature_quarantine`."""
    output = output or scratch_folder(spark, "feature-audit")
    documents = read_table(spark, data_dir, "feature_docs")
    validated = with_status(documents)
    observed, counts = observe_metrics(
        validated, **{status: count_if(col("status") == status) for status in STATUSES}
    )
    quarantined = publish_table(
        observed.where("status != 'ok'"), f"{output}/feature_quarantine"
    )
    write_run_report(spark, output, "feature_store_audit", counts.get)
    first_doc_ids = documents.groupBy("file").agg(F.min("doc_id").alias("first_doc"))
    doc_keys = skew_aware_join(
        documents.select("doc_id", "file"), first_doc_ids, ["file"], "left"
    )
    # Reuse the statuses in the quarantine table to avoid scanning the matrices again.
    return doc_keys.join(
        quarantined.select("doc_id", "status"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "file",
        "coalesce(status, 'ok') AS status",
        "coalesce(doc_id > first_doc, false) AS is_repeat",
    )


def feature_store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the latest usable document for each file into `current_feature_docs`, in `batches` batches.

    Documents with a null file or mean are written to `unusable_feature_docs` and never overwrite existing rows.
    """
    output = output or scratch_folder(spark, "feature-upsert")
    keep_latest_per_file = partial(first_per_key, keys=["file"], order=[desc("doc_id")])
    table = MergedTable(
        spark,
        f"{output}/current_feature_docs",
        f"{FEATURE_DOCS_SCHEMA}, mean double, value_count bigint",
        keep_latest_per_file,
    )
    documents = read_table(spark, data_dir, "feature_docs")
    is_usable = F.expr("file IS NOT NULL AND mean IS NOT NULL")

    def upsert_batches() -> None:
        for batch in split_by_id_range(documents, "doc_id", batches):
            table.upsert(
                with_mean(batch)
                .where(is_usable)
                .withColumn("value_count", value_count(stacked()))
            )

    unusable = with_mean(documents).where(~is_usable).drop("mean")
    run_concurrently(
        spark,
        upsert_batches,
        partial(
            publish_table, with_status(unusable), f"{output}/unusable_feature_docs"
        ),
    )
    return table.read().select("file", "doc_id", "value_count", "mean")


def minmax_per_track(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Min-max scale each matrix row across its frames and return its original range and scaled mean.

    Overwrites `rescaled_feature_docs` with the scaled documents, using the feature store schema.
    """
    documents = ensure_parallelism(
        read_table(spark, data_dir, "feature_docs"), "doc_id"
    )
    publish_table(
        rescale_documents(documents),
        f"{output or scratch_folder(spark, 'rescaling')}/rescaled_feature_docs",
    )
    rows = _explode_matrix_rows(documents, "doc_id").withColumn(
        "finite", with_pushdown_barrier(finite_values("row"))
    )
    return rows.where(F.size("finite") > 0).select(
        "doc_id",
        "feature",
        "coefficient",
        array_min("finite").alias("lo"),
        array_max("finite").alias("hi"),
        F.size("finite").cast("bigint").alias("frames"),
        (total(scale_rows(array("finite"))[0]) / F.size("finite")).alias("scaled_mean"),
    )


def frame_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose documents with the standard shape into one row per audio frame, leaving values unchanged."""
    row_exprs = {"centroid": "spectral_centroid[0]", "zcr": "zero_crossing_rate[0]"}
    row_exprs |= {f"mfcc_{i}": f"mfcc[{i}]" for i in range(MFCC_ROWS)}
    documents = read_table(spark, data_dir, "feature_docs").where(
        has_standard_rows() & is_rectangular(stacked())
    )
    frames = documents.select(
        "*", posexplode(get("spectral_centroid", 0)).alias("frame", "_")
    )
    return frames.selectExpr(
        "doc_id",
        "frame",
        "file",
        *(f"{expr}[frame] AS {name}" for name, expr in row_exprs.items()),
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coefficient's percentiles over all frames with mergeable sketches, to help choose a scaler."""
    rows = _explode_matrix_rows(
        ensure_parallelism(read_table(spark, data_dir, "feature_docs"), "doc_id")
    )
    values = rows.select("feature", "coefficient", explode("row").alias("value")).where(
        is_finite("value")
    )
    quantiles = values.groupBy("feature", "coefficient").agg(
        count("*").alias("value_count"),
        percentile_approx(
            "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    exploded = quantiles.select(
        "*",
        explode(map_from_arrays(lit(list(PERCENTILES)), "estimates")).alias(
            "pct", "estimate"
        ),
    )
    return exploded.select("feature", "coefficient", "pct", "value_count", "estimate")
