"""Exact top-k item similarity by shared features, such as tracks by their listeners or tags.

A self-join of the (item, feature) table would shuffle every pair within every feature. Instead, items are partitioned
into *blocks* of bounded work, and each feature's items are shuffled to a block once as a packed *basket* (a posting
list). The block's tasks sort the baskets by item, multiply the sparse matrices row by row (Gustavson, 1978) and keep
only `k` matches per item. Two kinds of skew are handled separately, both with exact results:

- A frequent (*broad*) feature, such as an account that has played a large part of the catalog, is not expanded into
  all pairs. Items carry a bitmask of their frequent features. Among items with the same bitmask, only the `k + 1`
  smallest can be a top match for an item that shares nothing else with them, so only those go into its basket.
- A *hot* item, such as a track that everyone plays, is split across several blocks, whose counts are then summed.
  Partial counts are also summed for an item with more candidates than a task holds in memory at once.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tunemesh.functions.numbers import DECIMALS
from tunemesh.operators import block_product
from tunemesh.operators.block_product import (
    COUNT_COLUMNS,
    ITEM_FIELDS,
    count_shared_features,
)
from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import top_k
from tunemesh.operators.task_input import split_batches_by_flag
from tunemesh.workspace import materialize_with_metrics, ensure_parallelism, task_count

# Fewer blocks mean fewer shuffled copies of each basket. These two limits bound the input of a block's task.
BLOCK_PRODUCTS = range(500_000, 64_000_000)
BLOCK_SOURCES = 2_000_000
# Number of products sorted per task. The tasks of a larger block share its shuffled copy of the baskets.
TASK_PRODUCTS = 16_000_000
BASKET_ITEMS = 4_096
BROAD_ITEMS = 1_000
BROAD_FEATURES = 63
# A set of this many features has 255 non-empty subsets; larger sets are matched by the sparse product instead.
SUBSET_FEATURES = 8

# A similarity function of the feature counts (shared, size, other_size), given as columns or arrays.
# It must increase with `shared` and decrease with `other_size`.
SimilarityMeasure = Callable


def cosine(shared, size, other_size):
    sqrt = F.sqrt if isinstance(shared, Column) else np.sqrt
    return shared / sqrt(size * other_size)


def jaccard(shared, size, other_size):
    return shared / (size + other_size - shared)


def top_k_overlaps(pairs: DataFrame, k: int, measure: SimilarityMeasure) -> DataFrame:
    """Return each item's `k` most similar other items among those that share a feature with it.

    The output columns are item, other, shared, similarity and rank.
    `pairs` must have distinct, non-null rows of a bigint `item` and a `feature`, and should be cheap to scan.
    """
    return _rank_matches(
        _product_matches(pairs, k, measure, lit(True), lit(True)), k, measure
    )


def top_k_set_overlaps(
    sets: DataFrame, k: int, measure: SimilarityMeasure
) -> DataFrame:
    """Like `top_k_overlaps`, for rows of an `item` and its sorted, distinct `features`, when most sets are small."""
    sized = sets.selectExpr("item", "features", "bigint(size(features)) AS size")
    sized, metrics = materialize_with_metrics(sized, longest=F.max("size"))
    is_small = col("size") <= SUBSET_FEATURES
    matches = _subset_matches(
        ensure_parallelism(sized.where(is_small & (col("size") > 0)), "item"), k
    )
    if (metrics["longest"] or 0) > SUBSET_FEATURES:
        pairs = sized.select("item", explode("features").alias("feature"))
        for is_source, is_candidate in ((~is_small, lit(True)), (is_small, ~is_small)):
            matches = matches.unionByName(
                _product_matches(pairs, k, measure, is_source, is_candidate)
            )
    return _rank_matches(matches, k, measure)


def _rank_matches(matches: DataFrame, k: int, measure: SimilarityMeasure) -> DataFrame:
    similarity = F.round(
        measure(col("shared"), col("size"), col("other_size")), DECIMALS
    )
    scored = matches.select("item", "other", "shared", similarity.alias("similarity"))
    return top_k(scored, ["item"], [desc("similarity"), "other"], k)


def _subset_matches(sets: DataFrame, k: int) -> DataFrame:
    """Match small sets by joining on their subsets, in time linear in the item count regardless of feature frequency.

    An item's best match with a given intersection is among the `k + 1` smallest sets that contain it.
    """
    subset_masks = sets.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, int(size)) - 1)) AS chosen"
    )
    subset_expr = (
        "filter(features, (feature, place) -> bit_get(chosen, place) = 1) AS subset"
    )
    subsets = subset_masks.selectExpr("item", "size", subset_expr)
    smallest = (
        top_k(subsets, ["subset"], ["size", "item"], k + 1)
        .drop("rank")
        .toDF("other", "other_size", "subset")
    )
    matches = skew_aware_join(subsets, smallest, ["subset"]).where("item != other")
    return matches.groupBy("item", "other", "size", "other_size").agg(
        expr("bigint(max(size(subset))) AS shared")
    )


def _feature_bitmask(frequent_features: list) -> Column:
    """Return the single-bit mask of a row's feature, or 0 if it is not a frequent feature."""
    cases = (
        when(col("feature") == feature, 1 << index)
        for index, feature in enumerate(frequent_features)
    )
    return coalesce(*cases, lit(0)).cast("bigint")


def _select_frequent_features(pairs: DataFrame, frequencies: DataFrame, k: int) -> list:
    """Select the most frequent features, as many as minimizes cost: more bits mean more item classes to keep."""
    top_features = (
        frequencies.where(col("width") > BROAD_ITEMS)
        .orderBy(desc("width"), "feature")
        .limit(BROAD_FEATURES)
    )
    features, sizes = map(list, zip(*top_features.collect(), strict=True))
    if len(features) == 1:
        return features
    bitmasks = (
        pairs.where(col("feature").isin(features))
        .groupBy("item")
        .agg(bit_or(_feature_bitmask(features)).alias("bits"))
    )
    prefixes = (
        bitmasks.select("bits")
        .distinct()
        .selectExpr("bits", f"explode(sequence(1, {len(features)})) AS used")
    )
    classes = prefixes.selectExpr(
        "used", "bits & ~shiftleft(-1L, used) AS bits"
    ).distinct()
    memberships = dict(classes.groupBy("used").agg(F.sum(bit_count("bits"))).collect())

    def estimate_cost(num_bits: int) -> float:
        basket_size = memberships[num_bits] / num_bits * (k + 1)
        return sum(size * min(size, basket_size) for size in sizes[:num_bits]) + sum(
            size**2 for size in sizes[num_bits:]
        )

    return features[: min(range(1, len(features) + 1), key=estimate_cost)]


def _compute_feature_metadata(pairs: DataFrame, k: int) -> tuple[DataFrame, bool]:
    """Return each feature's `bit`, `basket` size bound and number of `chunks`, and whether any feature is frequent."""
    counts = pairs.groupBy("feature").agg(count("*").alias("width"))
    frequencies, metrics = materialize_with_metrics(counts, widest=F.max("width"))
    frequent_features = (
        _select_frequent_features(pairs, frequencies, k)
        if (metrics["widest"] or 0) > BROAD_ITEMS
        else []
    )
    metadata = frequencies.withColumn(
        "bit", _feature_bitmask(frequent_features)
    ).selectExpr(
        "feature",
        "bit",
        "bit != 0 AS is_broad",
        f"if(bit = 0, width, bigint(least(width, {(k + 1) << len(frequent_features)}D))) AS basket",
    )
    return metadata.selectExpr("*", f"ceil(basket / {BASKET_ITEMS}) AS chunks"), bool(
        frequent_features
    )


def _width(field: str) -> Column:
    """Return an aggregate for the maximum byte width of an integer column. Negative values need all eight bytes."""
    return expr(f"nvl(max(ceil(length(hex(nullif({field}, 0))) / 2)), 0)")


def _pack_entries(
    entries: DataFrame, side: str, byte_widths: dict[str, int], *keys: str
) -> DataFrame:
    """Pack each group's items into parallel byte strings, which shuffle far more compactly than rows or arrays."""
    grouped = entries.groupBy(*keys).agg(
        collect_list(struct(*byte_widths)).alias("packed")
    )
    pack_exprs = (
        f"unhex(array_join(transform(packed.{field}, n -> lpad(hex(n), {2 * width}, '0')), '')) AS {side}_{field}"
        for field, width in byte_widths.items()
    )
    return grouped.selectExpr(*keys, f"size(packed) AS {side}_length", *pack_exprs)


def _partition_by_source(
    block_rows: DataFrame, byte_widths: dict[str, int], lanes: int
) -> DataFrame:
    """Explode to one row per source and basket, in `lanes` partitions per block, each sorted by source."""
    source_cols = {
        f"source_{field}": expr(
            f"substring(source_{field}, place * {width} + 1, {width})"
        )
        for field, width in byte_widths.items()
    }
    exploded = block_rows.withColumn(
        "place", expr("explode(sequence(0, source_length - 1))")
    )
    rows = exploded.withColumns(source_cols | {"source_length": lit(1)}).drop("place")
    shards = (
        rows.where(f"pmod(hash(source_item), {lanes}) = {shard_id}")
        for shard_id in range(lanes)
    )
    return reduce(lambda left, right: left.union(right), shards).sortWithinPartitions(
        "source_item"
    )


def _product_matches(
    pairs: DataFrame,
    k: int,
    measure: SimilarityMeasure,
    is_source: Column,
    is_candidate: Column,
) -> DataFrame:
    """Return a superset of each source's top `k` matches. The two predicates select each side by item `size`."""
    features, has_frequent_features = _compute_feature_metadata(pairs, k)
    entries = skew_aware_join(pairs, features, ["feature"])
    item_stats = entries.groupBy("item").agg(
        count("*").cast("int").alias("size"),
        bit_or("bit").alias("bits"),
        F.sum("basket").alias("work"),
    )
    items, metrics = materialize_with_metrics(
        item_stats,
        work=F.sum(when(is_source, col("work"))),
        sources=F.sum(when(is_source, col("size"))),
        most=F.max("work"),
        partners=count_if(is_candidate),
        **{f"{field}_width": _width(field) for field in ITEM_FIELDS},
    )
    byte_widths = {field: metrics[f"{field}_width"] for field in ITEM_FIELDS}
    num_blocks = task_count(pairs.sparkSession, metrics["work"] or 0, BLOCK_PRODUCTS)
    num_blocks = max(num_blocks, math.ceil((metrics["sources"] or 0) / BLOCK_SOURCES))
    block_work = math.ceil((metrics["work"] or 1) / num_blocks)
    budget = max(block_work, BLOCK_PRODUCTS.start)
    has_hot_items = (metrics["most"] or 0) > budget
    has_partial_counts = (
        has_hot_items
        or min(metrics["most"] or 0, metrics["partners"] or 0)
        > block_product.HELD_PARTNERS
    )
    entries = skew_aware_join(entries, items, ["item"])

    candidates = entries.where(is_candidate & ~col("is_broad"))
    if has_frequent_features:
        smallest = top_k(
            items.where(is_candidate & (col("bits") != 0)),
            ["bits"],
            ["size", "item"],
            k + 1,
        )
        candidates = candidates.unionByName(
            entries.where("is_broad").join(smallest, "item", "semi")
        )
    chunked = candidates.withColumn("chunk", expr("pmod(xxhash64(item), chunks)"))
    baskets = _pack_entries(
        chunked, "basket", byte_widths, "feature", "chunk", "is_broad"
    )

    # Unsplit items go to the first `num_blocks` blocks; hot items are salted across another `num_blocks`.
    salt = f"pmod(xxhash64(feature), ceil(work / {budget}))"
    block_id = expr(
        f"int(pmod(xxhash64(item) % {num_blocks} + {salt}, {num_blocks}) + if(work > {budget}, {num_blocks}, 0))"
    )
    source_entries = entries.where(is_source).withColumn("block", block_id)
    sources = _pack_entries(
        source_entries, "source", byte_widths, "feature", "chunks", "block"
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsplit_batches, split_batches = split_batches_by_flag(batches, "is_whole")
        yield from count_shared_features(unsplit_batches, k + 1, measure)
        yield from count_shared_features(split_batches, None, measure)

    block_rows = (
        sources.withColumn("chunk", expr("explode(sequence(0, chunks - 1))"))
        .repartition(num_blocks, "feature", "chunk")
        .join(baskets.hint("merge"), ["feature", "chunk"])
        .drop("feature", "chunk", "chunks")
        .repartitionById(2 * num_blocks if has_hot_items else num_blocks, "block")
        .withColumn("is_whole", col("block") < num_blocks)
        .drop("block")
    )
    counts = (
        _partition_by_source(
            block_rows, byte_widths, math.ceil(block_work / TASK_PRODUCTS)
        )
        .mapInArrow(multiply, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
        .where("item != other")
    )
    if has_partial_counts:
        counts = counts.groupBy("item", "other", "size", "other_size", "broad").agg(
            F.sum("narrow").alias("narrow")
        )
    return counts.selectExpr(
        "item", "other", "size", "other_size", "narrow + broad AS shared"
    )
