"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only built-in DataFrame functions.

Each source gets a target size, and each of its documents an expected number of copies. The integer part of that number
is guaranteed. The fractional part is an inclusion probability: documents are ranked by the ratio of random odds to
inclusion odds, and the lowest ranks get one extra copy. The sample size is fixed in advance, in the same unit as the
targets; if every document has size 1, it is a fixed number of documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    regexp_count,
    rint,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tunemesh.operators.ordering import with_row_numbers
from tunemesh.workspace import materialize

# Priorities are quantised to this many steps per doubling, which bounds the number of distinct priorities per source.
PRIORITY_STEPS = 64
# Ranks are bucketed into this many bins per unit of log(rank), and bins are grouped into bands.
RANK_BINS = 1024
BAND_BINS = 128
_ROUNDING = 1e-9


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `scale` times the corpus size, with at most `max_copies` of any source or document."""

    scale: float = 1.0
    max_copies: int = 2
    seed: int = 42


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_water_fill_level(
    rows: DataFrame, window: WindowSpec, total: Column, capacity: Column, weight: Column
) -> DataFrame:
    """Add the water-filling `level` at which `min(capacity, level * weight)` sums to `total` in each window partition.

    The window must order rows by `capacity / weight`, the order in which they saturate. Each row computes a candidate
    level assuming that only the preceding rows are saturated; the true level is the maximum candidate.
    """
    preceding_capacity = coalesce(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    preceding_weight = coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = greatest(
        F.sum(weight).over(_unbounded_frame(window)) - preceding_weight, weight
    )
    candidates = rows.withColumn(
        "level", when(weight > 0, (total - preceding_capacity) / remaining_weight)
    )
    return candidates.withColumn(
        "level", coalesce(F.max("level").over(_unbounded_frame(window)), lit(0.0))
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return with_row_numbers(sources, [asc_nulls_last("source")], "place").withColumn(
        "weight", round_robin_weight
    )


def _compute_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's `target` from its `weight` and `supply`, the part of `source_size` eligible for sampling.

    Sources with the same weight and supply saturate together, so only those groups are sorted in a single task.
    A corpus of n words has at most about sqrt(2n) distinct supplies, regardless of the number of sources.
    """
    global_window = Window.partitionBy(lit(0))
    capacity = settings.max_copies * col("supply")
    weight = col("weight")
    num_sources = col("members")
    groups = sources.groupBy("weight", "supply").agg(
        count("*").alias("members"), F.sum("source_size").alias("size")
    )
    budget_df = groups.withColumn(
        "budget", settings.scale * F.sum("size").over(global_window)
    )
    saturation_window = global_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "weight", "supply"
    )
    levels = _with_water_fill_level(
        budget_df,
        saturation_window,
        col("budget"),
        num_sources * capacity,
        num_sources * weight,
    )
    target = least(capacity, levels.agg(F.max("level")).scalar() * weight)
    return sources.select("source", "source_size", target.alias("target"))


def _allocate(doc_sizes: DataFrame, weights, settings: MixSettings) -> DataFrame:
    """Compute each source's size, target, and the `level` that scales its priorities to expected copies."""
    priority_sizes = materialize(
        doc_sizes.groupBy("source", "priority").agg(F.sum("size").alias("size"))
    )
    supply = expr("sum(if(priority > 0, size, 0)) AS supply")
    sources = priority_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), supply
    )
    targets = _compute_targets(_with_weight(sources, weights), settings)

    priority_window = Window.partitionBy("source").orderBy(desc("priority"))
    capacity = settings.max_copies * col("size")
    weight = col("size") * col("priority")
    levels = _with_water_fill_level(
        _join_on_source(priority_sizes, targets),
        priority_window,
        col("target"),
        capacity,
        weight,
    )
    return materialize(
        levels.select("source", "source_size", "target", "level").distinct()
    )


def _join_on_source(
    rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Null-safe join to a table with one row per source.

    Spark broadcasts the table if its stored size allows, and otherwise splits skewed partitions.
    """
    renamed_df = lookup_df.withColumnRenamed("source", "same_source")
    return rows.join(
        renamed_df, col("source").eqNullSafe(col("same_source")), how
    ).drop("same_source")


def _with_pareto_rank(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """Add `expected` copies, their integer part `certain`, and the Pareto `rank` (null if `expected` is an integer)."""
    expected = least(col("level") * col("priority"), lit(float(settings.max_copies)))
    guaranteed = floor(expected + _ROUNDING)
    inclusion_prob = expected - guaranteed
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    rank = when(
        inclusion_prob > _ROUNDING,
        (uniform / (1 - uniform)) / (inclusion_prob / (1 - inclusion_prob)),
    )
    return (
        rows.withColumns({"expected": expected, "certain": guaranteed, "rank": rank})
        .withColumn("bin", floor(log("rank") * RANK_BINS))
        .withColumn("band", floor(col("bin") / BAND_BINS))
    )


def _find_cutoff_bucket(rows: DataFrame, part: str) -> DataFrame:
    """Find each source's first `part` bucket that exceeds the remaining quota (`missing`), and the quota left for it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(part)
    ) - col("size")
    return (
        rows.withColumn("missing", col("missing") - preceding_size)
        .where(f"{part} IS NOT NULL AND size > missing")
        .groupBy("source")
        .agg(F.min(part).alias(f"last_{part}"), F.max("missing").alias("missing"))
    )


def _subdivide_cutoff_bucket(
    ranked_df: DataFrame, cutoff_buckets: DataFrame, part: str, sub_bucket: str
) -> DataFrame:
    """Sum `size` per `sub_bucket` within each source's cutoff bucket."""
    candidates = _join_on_source(ranked_df, materialize(cutoff_buckets)).where(
        f"{part} = last_{part}"
    )
    return candidates.groupBy(*cutoff_buckets.columns, sub_bucket).agg(
        F.sum("size").alias("size")
    )


def _compute_rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Compute each source's first excluded rank, chosen to bring the sample closest to its target size.

    Sizes are summed per band of ranks, then per bin within the cutoff band. Only the cutoff bin is sorted, so no task
    processes an entire source.
    """
    bands = ranked_df.groupBy("source", "target", "band").agg(
        expr("sum(size * certain) AS sure"),
        expr("sum(if(rank IS NULL, 0, size)) AS size"),
    )
    bands = bands.withColumn(
        "missing", col("target") - F.sum("sure").over(Window.partitionBy("source"))
    )
    bins = _subdivide_cutoff_bucket(
        ranked_df, _find_cutoff_bucket(bands, "band"), "band", "bin"
    )
    ranks = _subdivide_cutoff_bucket(
        ranked_df, _find_cutoff_bucket(bins, "bin"), "bin", "rank"
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
        - col("size") / 2
    )
    flagged_df = ranks.withColumn(
        "left_out", when(midpoint > col("missing"), col("rank"))
    )
    return flagged_df.groupBy("source", "last_bin").agg(
        F.min("left_out").alias("cutoff")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
    priority: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its `expected` and sampled `copies`.

    `weights` maps each `source` to its weight, defaulting to 0; a sequence is assigned round-robin to the sources in
    code point order, nulls last. A source's shortfall is redistributed among the others by weight. `size` defaults to
    the word count of `text`. Within a source, expected copies scale with `priority`, such as a quality score. It
    defaults to log(1 + size), which slightly favours full articles over fragments. Each source ends up within half a
    document of its target. The random draw depends only on the seed, `doc_id` and size, and no text is shuffled.

    A null source is treated as its own source. A null or negative size or priority counts as 0, and such documents are
    never sampled. Rows with the same `doc_id` (including null), size and priority tie, and are included or excluded
    together. Existing columns with the five output names are replaced and the rest are preserved. Empty input gives
    empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or settings.scale < 0
        or settings.max_copies < 1
    ):
        raise ValueError(
            "a mix needs weights and a scale of 0 or more, and at least one copy"
        )
    doc_size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    input_priority = lit(None) if priority is None else priority.cast("double")
    rows = docs.select(
        "doc_id",
        "source",
        doc_size.alias("size"),
        input_priority.alias("priority"),
        struct("*").alias("row"),
    )
    raw_priority = log1p("size") if priority is None else col("priority")
    quantized_priority = F.pow(
        2.0, rint(log2(raw_priority) * PRIORITY_STEPS) / PRIORITY_STEPS
    )
    is_eligible = (col("size") > 0) & (raw_priority > 0) & (raw_priority < float("inf"))
    rows = rows.withColumn(
        "priority", when(is_eligible, quantized_priority).otherwise(0.0)
    )

    doc_sizes = materialize(rows.drop("row"))
    allocation = _allocate(doc_sizes, weights, settings)
    cutoffs = _compute_rank_cutoffs(
        _with_pareto_rank(_join_on_source(doc_sizes, allocation), settings)
    )
    plan = materialize(_join_on_source(allocation, cutoffs, "left"))

    copies = expr(
        "int(certain) + if(rank IS NULL OR bin > last_bin OR rank >= cutoff, 0, 1)"
    )
    added_cols = "size", "source_size", "target", "expected", "copies"
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return (
        _with_pareto_rank(_join_on_source(rows, plan), settings)
        .withColumn("copies", copies)
        .select(*passthrough_cols, *added_cols)
    )


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return mixed_df.select(inline(array_repeat(struct("*"), col("copies"))))
