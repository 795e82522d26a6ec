"""BPE encoding by divide and conquer, and decoding.

A long text is split in half recursively, regardless of word boundaries, and the leaves are encoded in separate tasks.
The results are merged bottom-up. The token ids of two halves are correct except near their boundary, so a window around
the boundary is re-encoded, doubling in size until its tokens match those on both sides.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
)

from tunemesh.llm.batches import (
    map_texts,
    chunk_slices,
    text_chunk_slices,
    sanitize_text,
)
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER, ENCODING_CHUNK_BYTES, Vocabulary

LEAF_CHARS = 16_384
INITIAL_RADIUS = 64
# One matching token rules out a BPE merge across it; the rest cover lookahead in pre-tokenization and normalization.
MIN_MATCHING_TOKENS = 8


class Span(NamedTuple):
    """A substring and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half until each part fits in `leaf_chars` characters.

    Combining marks stay with their base character, because normalization can compose it with a non-adjacent mark.
    """
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    return (
        split_into_leaves(text[:middle], leaf_chars)
        + split_into_leaves(text[middle:], leaf_chars)
        if middle < len(text)
        else [text]
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    return int(np.argmax(np.append(a[:size] != b[:size], True)))


def _find_splice_point(
    span_ids: np.ndarray,
    edge_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_span: bool,
) -> tuple[int, int] | None:
    """Return how many ids to keep from the left span and to skip in the window, or None if they do not align.

    `edge_ids` encodes only the part of the span inside the window. It shares a prefix with `window_ids` and a suffix
    with `span_ids`, so where prefix and suffix overlap, window and span have the same tokens at the same text position.
    """
    if covers_span:
        return 0, 0
    suffix_length = _common_prefix_length(span_ids[::-1], edge_ids[::-1])
    n_skipped = len(edge_ids) - suffix_length
    return (
        (len(span_ids) - suffix_length, n_skipped)
        if _common_prefix_length(edge_ids, window_ids) - n_skipped
        >= MIN_MATCHING_TOKENS
        else None
    )


def _splice_spans(
    left: Span, right: Span, radius: int, left_edge_ids, window_ids, right_edge_ids
) -> Span | None:
    head = _find_splice_point(
        left.ids, left_edge_ids, window_ids, len(left.text) <= radius
    )
    tail = _find_splice_point(
        right.ids[::-1],
        right_edge_ids[::-1],
        window_ids[::-1],
        len(right.text) <= radius,
    )
    if head is None or tail is None:
        return None
    parts = (
        left.ids[: head[0]],
        window_ids[head[1] : len(window_ids) - tail[1]],
        right.ids[len(right.ids) - tail[0] :],
    )
    return Span(left.text + right.text, np.concatenate(parts))


def _merge_span_pairs(
    pairs: list[tuple[Span, Span]], vocabulary: Vocabulary, radius: int
) -> list[Span]:
    """Merge each pair of adjacent spans, batch-encoding the boundary windows of all pending pairs."""
    merged = [None] * len(pairs)
    while pending := [i for i, span in enumerate(merged) if span is None]:
        edge_texts = [
            (pairs[i][0].text[-radius:], pairs[i][1].text[:radius]) for i in pending
        ]
        texts = pa.array(
            [text for left, right in edge_texts for text in (left, left + right, right)]
        )
        encoded = (
            ids
            for chunk in text_chunk_slices(texts)
            for ids in vocabulary.encode(texts[chunk])
        )
        for i in pending:
            merged[i] = _splice_spans(
                *pairs[i], radius, next(encoded), next(encoded), next(encoded)
            )
        radius *= 2
    return merged


def merge_trees(
    trees: list[list[Span]], vocabulary: Vocabulary, radius: int = INITIAL_RADIUS
) -> RaggedArray:
    """Merge encoded leaves into the token ids of each full text, processing one level of all trees at a time."""
    while pairs := [
        pair for spans in trees for pair in zip(spans[::2], spans[1::2], strict=False)
    ]:
        merged = iter(_merge_span_pairs(pairs, vocabulary, radius))
        trees = [
            [next(merged) for _ in spans[1::2]] + spans[len(spans) // 2 * 2 :]
            for spans in trees
        ]
    ids = [root.ids for (root,) in trees]
    return RaggedArray(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))


def encode_documents(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row: the exact encoding of its full `text`, without BOS or EOS tokens.

    Texts of up to `leaf_chars` characters are encoded map-side as a single leaf; only the leaves of longer texts are
    shuffled. `leaf_chars` does not affect the result.

    A null or empty text yields no ids. Special token strings are encoded as special tokens. Each input row produces one
    output row, including duplicate rows and rows with a null or duplicate `doc_id`. Other columns are ignored, and
    empty input produces empty output.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf needs at least one character")
    vocabulary = Vocabulary(tokenizer)
    radius = max([INITIAL_RADIUS, *map(len, vocabulary.special_ids)])
    encode_column = partial(
        map_texts,
        lambda texts: vocabulary.encode(texts).to_arrow(),
        limit=ENCODING_CHUNK_BYTES,
    )

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    @arrow_udf("array<int>")
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for trees in batches:
            for chunk in chunk_slices(
                trees.value_lengths().to_numpy() * np.int64(leaf_chars),
                ENCODING_CHUNK_BYTES,
            ):
                leaves, offsets = trees[chunk].flatten(), lengths_to_offsets(
                    trees[chunk].value_lengths()
                )
                spans = list(
                    map(
                        Span,
                        leaves.field("text").to_pylist(),
                        RaggedArray.from_arrow(leaves.field("ids")),
                    )
                )
                spans_by_tree = [
                    spans[start:stop]
                    for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
                ]
                yield merge_trees(spans_by_tree, vocabulary, radius).to_arrow()

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    short_docs = texts.where(~is_long).select(
        "doc_id", encode_column("text", "array<int>").alias("token_ids")
    )
    # The shuffle that counts duplicate rows also distributes the leaves and limits each group to the size of one text.
    # With a non-outer explode, Spark would run the split UDF a second time to filter out empty arrays.
    leaves = (
        texts.where(is_long)
        .select(
            "doc_id",
            sha2("text", 256).alias("digest"),
            map_texts(split_texts, "text", "array<string>").alias("parts"),
        )
        .select("doc_id", "digest", posexplode_outer("parts").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(count("*").alias("copies"))
    )
    long_docs = (
        leaves.withColumn("ids", encode_column("text", "array<int>"))
        .groupBy("doc_id", "digest", "copies")
        .agg(sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves"))
        .select("doc_id", "copies", merge_leaves("leaves").alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return short_docs.unionByName(long_docs.select("doc_id", "token_ids"))


def decode_documents(
    encoded_docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Add or replace `text` with the decoded `token_ids`, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. No shuffle is required.
    """
    vocabulary = Vocabulary(tokenizer)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_slices(
                4 * ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            ):
                yield vocabulary.decode(RaggedArray.from_arrow(ids[chunk]))

    return encoded_docs.withColumn("text", decode_ids("token_ids"))
