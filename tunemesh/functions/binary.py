"""Column expressions for binary file contents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    decode,
    encode,
    lit,
    octet_length,
    sha2,
    substring,
    transform,
    when,
)

from tunemesh.functions.columns import ColumnLike, as_column, let

BYTE_CHARSET = "ISO-8859-1"


def size_bytes(content: ColumnLike) -> Column:
    return octet_length(content).cast("bigint")


def sha256(content: ColumnLike) -> Column:
    return sha2(content, 256)


def chunks(content: ColumnLike, chunk_size: int) -> Column:
    """Split content into chunks of `chunk_size` bytes. The last may be shorter; empty content yields no chunks."""
    if chunk_size < 1:
        raise ValueError("the chunk size must be positive")

    def split_into_chunks(data: Column) -> Column:
        placeholders = array_repeat(
            lit(0), ceil(octet_length(data) / chunk_size).cast("int")
        )
        return transform(
            placeholders,
            lambda _, index: substring(data, index * chunk_size + 1, chunk_size),
        )

    # Reading a binary column copies it, so evaluate it once instead of once per chunk.
    return let(as_column(content), split_into_chunks)


def bytes_to_text(content: ColumnLike) -> Column:
    """Decode bytes as Latin-1 (one character per byte) so arbitrary binary data can be stored in a JSON string."""
    return decode(content, BYTE_CHARSET)


def text_to_bytes(text: ColumnLike) -> Column:
    """Encode text as Latin-1, reversing `bytes_to_text`. Return null if any character is above U+00FF."""
    text = as_column(text)
    return when(text.rlike(r"\A[\x00-\xFF]*+\z"), encode(text, BYTE_CHARSET))
