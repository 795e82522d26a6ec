"""Token counting using vectorized BPE merges applied in rank order."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tunemesh.llm.batches import map_texts, sanitize_text
from tunemesh.llm.vocabulary import DEFAULT_TOKENIZER, ENCODING_CHUNK_BYTES, Vocabulary


def count_tokens(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full `text`, without adding BOS or EOS tokens. Needs no shuffle.

    Each task collects the distinct pre-tokens of a few megabytes of text into one ragged array, merges them together
    (`MergeTable.merge`) and counts the remaining symbols per text; per-text id sequences are never materialized.

    A null or empty text has 0 bytes and 0 tokens. A special token's string counts as one token. Every row is counted
    independently, including duplicates. Existing `n_bytes` and `n_tokens` columns are replaced; all others are kept.
    """
    vocabulary = Vocabulary(tokenizer)
    n_tokens = map_texts(
        lambda texts: pa.array(vocabulary.count(texts)),
        "text",
        "bigint",
        ENCODING_CHUNK_BYTES,
    )
    return docs.withColumns(
        {"n_bytes": octet_length(sanitize_text()).cast("bigint"), "n_tokens": n_tokens}
    )
