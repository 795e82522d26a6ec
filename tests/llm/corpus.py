"""Small test corpora and shared helpers. All texts here, including the corrupted ones, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tunemesh.llm.tables import TABLE_SCHEMAS
from tunemesh.llm.vocabulary import resolve_tokenizer_path
from tunemesh.workspace import literal_table

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Tokenizer edge cases: special tokens, contractions, unusual whitespace, combining marks, expanding case mappings.
FRAGMENTS = (
    *(
        "a",
        "aa",
        "e",
        "th",
        "The",
        "1",
        "!",
        ",",
        ".",
        "'s",
        "'",
        "re",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "\u2003", "\u3000", "\x1c", "\x85", "\0"),
    *("Σ", "İ", "ß", "é", "\u0301", "\u0323", "中", "😀", "ᄀ", "ᅡ", "ᆨ"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12345 !!! ---",
    "ÉTÉ été\xa0no\u2003break İstanbul ΟΔΟΣ",
    "end<|endoftext|>start <|ENDOFTEXT|>",
    "nul\0inside 😀 中文",
    "same same same same same",
    "same same same same same",
)
# Column names that operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "score size copies rank level row fingerprint identity repeat shard piece ids place digest draw features "
    "n_tokens lang_pred licenses category node cell priority expected least n_near"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    alphabets = (rng.sample(FRAGMENTS, rng.randint(1, 8)) for _ in range(count))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_fragments)))
        for alphabet in alphabets
    ]


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from texts (assigned ids from 0) or tuples of leading column values."""
    row_tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return literal_table(
        spark,
        [row + (None,) * (5 - len(row)) for row in row_tuples],
        TABLE_SCHEMAS["documents"],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(sample_dir) / f"{table}.parquet").to_pylist()


def reference_encode(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_decode(tokenizer_name: str, token_ids: list[list[int]]) -> list[str]:
    return Tokenizer.from_file(
        str(resolve_tokenizer_path(tokenizer_name))
    ).decode_batch(token_ids, skip_special_tokens=False)


def reference_component_ids(ids: list[int], edges) -> list[int]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    parent = list(range(len(ids)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)), key=ids.__getitem__)
        parent[high] = low
    return [ids[find_root(node)] for node in range(len(ids))]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
