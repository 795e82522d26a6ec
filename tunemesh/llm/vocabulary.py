"""Vectorized encoding with byte-level BPE vocabularies loaded from `tokenizers` or `tiktoken` files."""

import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunemesh.llm.batches import split_at_mask, utf8_bytes
from tunemesh.llm.merging import MergeTable
from tunemesh.llm.ragged import RaggedArray, lengths_to_offsets
from tunemesh.llm.rank_files import load_rank_file

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Encoding uses larger chunks than usual because each distinct word is merged only once per chunk.
ENCODING_CHUNK_BYTES = 4 << 20

# Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul letters that behave the same in every Unicode version.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џא-תء-غف-يぁ-んァ-ヶ一-龥가-힣"
# In a vocabulary file these bytes map to their own code points; the rest map to code points from 256, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Punctuation that marks a pre-token boundary when it follows a letter.
PUNCTUATION_MARKS = '!"#$%&)*,.:;?'
_PROBE_TEXT = "It's  a camelCase Test,\n\n of 12345 words  and\tspaces!\n\nÉté, Straße. Ĳssel ΟΔΟΣ Ёж 漢字かな 한글 .\r\n "


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a bare file name against TOKENIZER_DIR; return any other path unchanged."""
    return (
        Path(name)
        if os.path.dirname(name)
        else Path(os.environ.get("TOKENIZER_DIR", "."), name)
    )


def _build_suffix_lookup(pattern: str, code_point_limit: int) -> np.ndarray:
    """Map a text's last two UTF-8 bytes to whether it ends in a `pattern` character below `code_point_limit`."""
    table = np.zeros((256, 256), bool)
    for character in re.findall(pattern, "".join(map(chr, range(code_point_limit)))):
        table[(..., *character.encode()[-2:])] = True
    return table.ravel()


_IS_SPACE, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, PUNCTUATION_MARKS)
)
_ENDS_IN_SPACE = _build_suffix_lookup(r"\s", 0x3001)
_ENDS_IN_LETTER = _build_suffix_lookup(f"[{PLAIN_LETTERS}]", 0x800)


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode texts by word, returning the distinct words and each text's word indices.

    Splits occur only at pre-token boundaries: before a run of whitespace, and between a letter and PUNCTUATION_MARKS.
    """
    data, offsets = utf8_bytes(texts)
    is_start = (_IS_SPACE | _IS_MARK)[data]
    positions = np.flatnonzero(is_start)
    suffixes = (
        data.take(positions - 2, mode="wrap").astype(np.intp) << 8 | data[positions - 1]
    )
    is_start[positions] = np.where(
        _IS_SPACE[data[positions]], ~_ENDS_IN_SPACE[suffixes], _ENDS_IN_LETTER[suffixes]
    )
    words, offsets = split_at_mask(data, offsets, is_start)
    encoded = words.dictionary_encode()
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)


def _is_supported(spec: dict) -> bool:
    model, added = spec["model"], spec["added_tokens"]
    return (
        model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            re.search(rf"[\s{PUNCTUATION_MARKS}]", token["content"]) for token in added
        )
    )


class Vocabulary:
    """A tokenizer loaded once on the driver. Its lookup tables (a few megabytes) are shipped in the task closure.

    A word of plain letters is a single pre-token. All other words go through the file's normalizer and pre-tokenizer,
    so Unicode handling matches the library. Raises ValueError for tokenizers that vectorized merging cannot reproduce
    (non-BPE models, dropout, pre-tokens that span words).
    """

    def __init__(self, tokenizer: str = DEFAULT_TOKENIZER):
        path = resolve_tokenizer_path(tokenizer)
        if path.suffix not in (".json", ".tiktoken"):
            raise ValueError(
                f"{path} is not a JSON file of the tokenizers library, nor a rank file of tiktoken"
            )
        hf_tokenizer = (
            Tokenizer.from_file(str(path))
            if path.suffix == ".json"
            else load_rank_file(path, _CHAR_TO_BYTE)
        )
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        spec = json.loads(hf_tokenizer.to_str())
        if not _is_supported(spec):
            raise ValueError(f"{path} is not plain byte-level BPE")
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max((ids | self.special_ids).values()) + 1

        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Each special token is a pre-token of one symbol outside the byte range, so merging leaves it unchanged.
        self._special_symbols = {
            token: 256 + i for i, token in enumerate(self.special_ids)
        }
        characters = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        special_ids = list(self.special_ids.values())
        self._inner_ids = np.array(
            [ids[character] for character in characters] + special_ids, np.int32
        )
        self._final_ids = np.array(
            [ids[character + suffix] for character in characters] + special_ids,
            np.int32,
        )
        probe_bytes = self._pre_tokens(" A")[0]
        self._lowers_case = ord("a") in probe_bytes
        self._drops_space = ord(" ") not in probe_bytes
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            *np.array(merges, np.int32).reshape(-1, 3).T.copy(), self.size
        )

        # Without a decoder, the library joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        id_to_token = {
            id_: bytes(map(_CHAR_TO_BYTE.get, token)) if spec["decoder"] else token
            for token, id_ in ids.items()
        }
        id_to_token |= {id_: token for token, id_ in self.special_ids.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(self.size)), pa.large_binary()
        )

        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != hf_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} does not tokenise each word on its own")

    def _pre_tokens(self, word: str) -> list[list[int]]:
        if word in self._special_symbols:
            return [[self._special_symbols[word]]]
        if self._special.search(word):
            return [
                token
                for part in self._special.split(word)
                for token in self._pre_tokens(part)
            ]
        normalized = self._normalizer.normalize_str(word) if self._normalizer else word
        return [
            list(map(_CHAR_TO_BYTE.get, token))
            for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _word_ids(self, words: pa.Array) -> RaggedArray:
        """Return each word's token ids by merging all pre-tokens together in one ragged array of bytes."""
        space = f"[{string.whitespace}]*" if self._drops_space else " ?"
        is_plain = pc.match_substring_regex(
            words, f"^{space}[{PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        plain = words.filter(is_plain)
        plain = pc.utf8_lower(plain) if self._lowers_case else plain
        plain = pc.ascii_ltrim_whitespace(plain) if self._drops_space else plain
        fallback = [
            self._pre_tokens(word) for word in words.filter(~is_plain).to_pylist()
        ]
        fallback_pre_tokens = RaggedArray.from_arrow(
            pa.array(chain.from_iterable(fallback), pa.list_(pa.int32()))
        )
        pre_tokens = RaggedArray(*utf8_bytes(plain)).followed_by(fallback_pre_tokens)

        symbols = self._inner_ids[pre_tokens.values]
        ends = pre_tokens.offsets[1:] - 1
        symbols[ends] = self._final_ids[pre_tokens.values[ends]]
        pre_token_counts = np.append(
            np.ones(len(plain), np.int64), np.fromiter(map(len, fallback), np.int64)
        )
        ids = self._merges.merge(pre_tokens.with_values(symbols)).joined(
            lengths_to_offsets(pre_token_counts)
        )
        return ids.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        distinct_words, word_indices = _distinct_words(texts)
        return word_indices.with_values(
            self._word_ids(distinct_words).lengths[word_indices.values]
        ).sums()

    def encode(self, texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices = _distinct_words(texts)
        return (
            self._word_ids(distinct_words)
            .take(word_indices.values)
            .joined(word_indices.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row to text, including special tokens. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = self._spellings.take(ids.values.astype(np.int32, copy=False))
        if tokens.null_count:
            ids = ids.where(tokens.is_valid().to_numpy(zero_copy_only=False))
            tokens = tokens.drop_null()
        separator = pa.scalar(self._separator, pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(ids.offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
