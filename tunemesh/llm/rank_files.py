"""Loader for `tiktoken` rank files: one line per token, with its Base64-encoded bytes and its rank."""

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

END_TOKEN = "<|endoftext|>"


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair that merges into `token`, found by applying lower-rank merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"no merge of two earlier tokens gives {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def load_rank_file(path: Path, char_to_byte: Mapping[str, int]) -> Tokenizer:
    """Build a byte-level BPE tokenizer from a rank file; `char_to_byte` maps the byte-level alphabet to byte values.

    The format stores no split pattern or special tokens. Texts are split with the standard GPT-2 byte-level pattern,
    and END_TOKEN is assigned the first unused id.
    """
    lines = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    byte_to_char = {byte: character for character, byte in char_to_byte.items()}
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_char)
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [
        tuple(map(token_strings.get, _find_last_merge(token, ranks)))
        for token in token_strings
        if len(token) > 1
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token_strings[token]: rank for token, rank in ranks.items()}, merges
        )
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.add_special_tokens([END_TOKEN])
    return tokenizer
