"""Test token counting, encoding and decoding against the tokenizers library."""

import base64
import hashlib
import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    generate_edge_case_texts,
    documents,
    reference_encode,
    reference_decode,
    get_query_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import jobs
from tunemesh.llm.bpe import (
    Span,
    merge_trees,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from tunemesh.llm.merging import MergeTable
from tunemesh.llm.ragged import RaggedArray
from tunemesh.llm.token_counts import count_tokens
from tunemesh.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    PLAIN_LETTERS,
    Vocabulary,
    resolve_tokenizer_path,
)
from tunemesh.workspace import literal_table


@pytest.fixture(scope="module", params=TOKENIZERS)
def named_vocabulary(request) -> tuple[str, Vocabulary]:
    return request.param, Vocabulary(request.param)


def to_lists(rows: RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in rows]


def test_merges_leftmost_lowest_rank_pair_first_in_each_sequence():
    a, b, c, aa, bc, ab, aabc = range(7)
    table = MergeTable(
        *np.array([(a, a, aa), (b, c, bc), (a, b, ab), (aa, bc, aabc)]).T, 7
    )
    sequences = RaggedArray.from_arrow(
        pa.array([[a, b, c], [a, b], [a, a, a, a, a], [a, a, b, c], [c], [a], [a]])
    )
    assert to_lists(table.merge(sequences)) == [
        [a, bc],
        [ab],
        [aa, aa, a],
        [aabc],
        [c],
        [a],
        [a],
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier merges"):
        MergeTable(*np.array([(2, 0, 3), (0, 1, 2)]).T, 4)


def test_edge_case_encoding_and_decoding_match_reference(named_vocabulary):
    name, vocabulary = named_vocabulary
    texts = generate_edge_case_texts(1500, 80)
    expected = reference_encode(name, texts)
    ids = vocabulary.encode(pa.array(texts))
    assert to_lists(ids) == expected
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert vocabulary.decode(ids).to_pylist() == reference_decode(name, expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken_and_round_trips(name):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    special_tokens = {"<|endoftext|>": len(ranks)}
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    tokens, rng = list(ranks), random.Random(2)
    texts = generate_edge_case_texts(1500, 80) + [
        b"".join(rng.sample(tokens, 9)).decode(errors="ignore") for _ in range(5000)
    ]
    vocabulary = Vocabulary(name)
    ids = vocabulary.encode(pa.array(texts))
    assert to_lists(ids) == [
        reference.encode(text, allowed_special="all") for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_for_all_plain_letters(named_vocabulary):
    name, vocabulary = named_vocabulary
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xD800))))
    shuffled_letters = random.Random(0).sample(letters, len(letters))
    texts = [
        f"{letter}, a{letter}{other}{letter}?!"
        for letter, other in zip(letters, shuffled_letters, strict=True)
    ]
    assert to_lists(vocabulary.encode(pa.array(texts))) == reference_encode(name, texts)


def test_decoding_random_ids_matches_reference(named_vocabulary):
    name, vocabulary = named_vocabulary
    rng = random.Random(1)
    ids = [
        [
            rng.randrange(rng.choice([300, vocabulary.size + 500]))
            for _ in range(size % 9)
        ]
        for size in range(900)
    ]
    assert vocabulary.decode(
        RaggedArray.from_arrow(pa.array(ids))
    ).to_pylist() == reference_decode(name, ids)


@pytest.mark.parametrize("leaf_chars", [1, 7, 150])
def test_merged_leaves_match_full_text_encoding(named_vocabulary, leaf_chars):
    name, vocabulary = named_vocabulary
    long_range_cases = [
        "a" * 1001,
        "ab" * 400 + "c",
        " " * 700 + "x" + "\n" * 333,
        "e" + "\u0316" * 600 + "\u0301 end",
    ]
    texts = (
        generate_edge_case_texts(200, 4 * leaf_chars + 40)
        + long_range_cases
        + [generate_text(1, 300), generate_text(2, 300).replace(" ", "")]
    )
    leaves = [split_into_leaves(text, leaf_chars) for text in texts]
    encoded = iter(
        vocabulary.encode(pa.array([leaf for parts in leaves for leaf in parts]))
    )
    trees = [[Span(leaf, next(encoded)) for leaf in parts] for parts in leaves]
    assert to_lists(merge_trees(trees, vocabulary, radius=16)) == reference_encode(
        name, texts
    )


def test_split_ignores_word_boundaries_but_keeps_combining_marks_attached():
    assert split_into_leaves("abcd efgh", 3) == ["ab", "cd", " e", "fgh"]
    assert split_into_leaves("ae\u0301\u0323x", 4) == ["ae\u0301\u0323", "x"]


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="each word on its own"):
        Vocabulary(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="not a JSON file"):
        Vocabulary("piece_bpe_32k.model")


def test_counts_edge_case_tokens_without_truncation_or_shuffle(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 100_000).replace(" ", ""),
        "word " * 900_000,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    texts_with_ids = zip(texts, reference_encode(DEFAULT_TOKENIZER, texts), strict=True)
    expected = [
        (len((text or "").encode()), len(ids), "extra") for text, ids in texts_with_ids
    ]
    assert_same_rows(counts_df.select("n_bytes", "n_tokens", "score"), expected)
    assert "Exchange" not in get_query_plan(counts_df, capsys)
    assert count_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(invalid_df).select("n_tokens").first()[0] == len(
        reference_encode(DEFAULT_TOKENIZER, ["a�b"])[0]
    )


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
def test_encodes_every_edge_case_row_without_truncation(spark, tokenizer):
    long_text = generate_text(4, 3000)
    short_text = generate_text(5, 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (50, short_text),
        (None, long_text),
        (None, short_text),
        (51, "a" * 5001),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer, leaf_chars=20
    )
    ids = reference_encode(tokenizer, [text for _, text in rows])
    expected = zip(
        [doc_id for doc_id, _ in rows],
        ids,
        reference_decode(tokenizer, ids),
        strict=True,
    )
    assert_same_rows(decode_documents(encoded_df, tokenizer), expected)


def test_byte_level_round_trip_is_lossless(spark):
    texts = generate_edge_case_texts(60, 200)
    decoded_df = decode_documents(
        encode_documents(documents(spark, texts), TOKENIZERS[1], 50), TOKENIZERS[1]
    )
    assert_same_rows(decoded_df.select("doc_id", "text"), enumerate(texts))


def test_decode_handles_null_ids_and_empty_input(spark):
    df = literal_table(
        spark, [(None,), ([],), ([None, 320, -1, 10**9],)], "token_ids array<int>"
    )
    assert [row.text for row in decode_documents(df).collect()] == ["", "", "a</w>"]
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_jobs_match_reference_on_sample_data(spark, sample):
    docs = read_sample_rows(sample, "documents")
    ids = reference_encode(DEFAULT_TOKENIZER, [doc["text"] for doc in docs])
    counts, digests = [], []
    for doc, token_ids, decoded in zip(
        docs, ids, reference_decode(DEFAULT_TOKENIZER, ids), strict=True
    ):
        counts.append(
            (
                doc["doc_id"],
                len(doc["text"].encode()),
                len(token_ids),
                len(token_ids) > 2048,
            )
        )
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), decoded)
        )
        digests.append((doc["doc_id"], len(token_ids), *hashes))
    assert_same_rows(jobs.token_counts(spark, sample), counts)
    assert_same_rows(jobs.bpe_round_trip(spark, sample), digests)
