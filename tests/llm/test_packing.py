"""Test best-fit packing against a linear-scan reference, and the write/read round trip of packed matrices."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_encode,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import jobs
from tunemesh.llm.packing import (
    PackingSettings,
    best_fit_decreasing,
    pack_documents,
    unpack_segments,
    write_matrices,
)
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER

END = 49407
SMALL_SETTINGS = PackingSettings(
    sequence_length=32, matrix_rows=3, shard_documents=20, pool_pieces=25
)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - size)
    return sorted(remaining_capacities)


def expected_pieces(rows: list[tuple], seq_len: int) -> Counter:
    pieces = Counter()
    for (doc_id, _), ids in zip(
        rows,
        reference_encode(DEFAULT_TOKENIZER, [text for _, text in rows]),
        strict=True,
    ):
        ids = (*ids, END)
        pieces.update(
            (doc_id, start // seq_len, ids[start : start + seq_len])
            for start in range(0, len(ids), seq_len)
        )
    return pieces


def stored_pieces(matrices: list[dict]) -> Counter:
    pieces = Counter()
    for matrix in matrices:
        ids, positions = (
            np.frombuffer(matrix[name], matrix["dtype"])
            for name in ("input_ids", "position_ids")
        )
        offsets = matrix["cu_seqlens"]
        width = matrix["n_columns"]
        assert offsets[-1] == len(ids) == len(positions) == matrix["n_rows"] * width
        assert set(range(0, len(ids), width)) <= set(offsets)
        for doc_id, piece, (start, stop) in zip(
            matrix["doc_ids"], matrix["pieces"], pairwise(offsets), strict=True
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            if piece is None:
                assert stop % width == 0 and set(ids[start:stop]) == {END}
            else:
                pieces[doc_id, piece, tuple(ids[start:stop].tolist())] += 1
    return pieces


def test_packing_uses_best_fit_rather_than_first_fit():
    assert best_fit_decreasing([1, 6, 4, 8, 5], 10) == [[3, 0], [1, 2], [4]]
    assert best_fit_decreasing([14, 10, 9, 1], 20) == [[0], [1, 2, 3]]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tree_based_best_fit_matches_linear_scan(capacity):
    rng = random.Random(capacity)
    for count in range(0, 200, 7):
        sizes = [rng.randint(1, capacity) for _ in range(count)]
        bins = best_fit_decreasing(sizes, capacity)
        assert sorted(item for bin_items in bins for item in bin_items) == list(
            range(count)
        )
        assert sorted(
            capacity - sum(sizes[item] for item in bin_items) for bin_items in bins
        ) == reference_best_fit(sizes, capacity)


def test_edge_case_rows_round_trip(spark, tmp_path):
    boundary_rows = [(60, "word " * 31), (61, "word " * 32), (62, "word " * 63)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        (70, generate_text(1, 2000)),
        *[(71, "a repeated row")] * 60,
    ]
    stored_df = write_matrices(
        pack_documents(
            with_conflicting_columns(documents(spark, rows)), settings=SMALL_SETTINGS
        ),
        str(tmp_path / "m"),
    )
    matrices = pq.read_table(tmp_path / "m").to_pylist()
    assert stored_pieces(matrices) == expected_pieces(rows, 32)
    assert len({(matrix["shard"], matrix["matrix"]) for matrix in matrices}) == len(
        matrices
    )
    segments = unpack_segments(stored_df).collect()
    actual = Counter(
        (row.doc_id, row.piece, tuple(np.frombuffer(row.ids, "<u2").tolist()))
        for row in segments
    )
    assert actual == expected_pieces(rows, 32)
    assert len({row.shard for row in segments if row.doc_id == 70}) > 1


def test_matrices_do_not_depend_on_partitioning(spark):
    docs = documents(spark, [generate_text(seed, seed % 23) for seed in range(90)])
    assert_same_rows(
        *(
            pack_documents(docs.repartition(num_partitions), settings=SMALL_SETTINGS)
            for num_partitions in (1, 7)
        )
    )


def test_rerun_overwrites_matrices_even_with_empty_input(spark, tmp_path):
    for texts in (["one"], []):
        stored_df = write_matrices(
            pack_documents(documents(spark, texts)), str(tmp_path)
        )
        assert unpack_segments(stored_df).count() == len(texts)


def test_sample_data_is_packed_losslessly_with_minimal_padding(spark, sample, tmp_path):
    result_df = jobs.packed_token_ids(spark, sample, output=str(tmp_path))
    expected = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample, "documents")],
        2048,
    )
    matrices = pq.read_table(tmp_path / "packed_matrices").to_pylist()
    assert stored_pieces(matrices) == expected
    digests = [
        (*key, len(ids), hashlib.sha256(np.array(ids, "<u2")).hexdigest())
        for *key, ids in expected
    ]
    assert_same_rows(
        result_df.select("doc_id", "piece", "n_tokens", "ids_sha256"), digests
    )
    assert sum(len(ids) for *_, ids in expected) > 0.99 * sum(
        matrix["cu_seqlens"][-1] for matrix in matrices
    )
