"""Byte-level BPE tokenization that encodes each distinct word once instead of every occurrence."""

import codecs
import json
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwatch.llm import texts as T
from shelfwatch.llm.merges import Merges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token IDs are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The pre-tokenizer regex never splits plain words, so they can skip pre-tokenization.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PLAIN_WORD = re.compile(f" ?{_LETTER}+")
# Cap word length for vectorized encoding, which takes one pass per byte of the longest word.
_SHORT_PLAIN_WORD = rf"\A ?{_LETTER}{{1,32}}\z"

# Punctuation that starts a new word after a letter. Excludes characters used in special tokens.
_PUNCTUATION = '!"#$%&()*+,.:;=?@'

# Larger than the default slice size, since larger slices have fewer distinct words per byte.
WORD_SLICE_BYTES = 2 << 20

# In the vocabulary, printable bytes map to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Each task clears its word cache once the estimated size exceeds this limit.
_MEMO_BYTES = 64 << 20
_MEMO_BYTES_PER_ENTRY = 140


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a tokenizer JSON file, defaulting to the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = tokenizer_path.read_text("utf-8")
    if not _supports_word_splitting(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def to_byte_symbols(text: str) -> str:
    """Map the UTF-8 bytes of ``text`` to their byte-level vocabulary symbols."""
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_SYMBOLS)[0]


def load_merges(tokenizer_json: str) -> Merges:
    model = json.loads(tokenizer_json)["model"]
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Merges([vocab[symbol] for symbol in _BYTE_SYMBOLS], rules)


def make_text_encoder(tokenizer_json: str) -> T.TextFunction:
    """Return a function that encodes texts as packed token IDs, without adding special tokens."""
    tokenizer = load_tokenizer(tokenizer_json)
    merges = load_merges(tokenizer_json)

    def encode_word(word: str) -> bytes:
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_plain_words(words: pa.Array) -> pa.Array:
        ids, offsets = merges.encode(*T.flatten_bytes(words))
        return T.unflatten_bytes(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)

    return WordwiseEncoder(encode_word, encode_plain_words).convert


class WordwiseEncoder(dict[bytes, bytes]):
    """Encode each text as a binary value by concatenating the encodings of its words.

    Texts are split only where the pre-tokenizer regex splits regardless of context, so a word has
    the same tokens in isolation as in its text. Short plain words are encoded in one batch by
    ``encode_plain_words``, if provided. All other words are encoded individually and cached.
    """

    def __init__(
        self,
        encode_word: Callable[[str], bytes],
        encode_plain_words: T.TextFunction | None = None,
    ):
        self._convert_word = encode_word
        self._convert_plain = encode_plain_words
        self._size = 0

    def __missing__(self, word: bytes) -> bytes:
        encoded = self[word] = self._convert_word(word.decode())
        self._size += len(word) + len(encoded) + _MEMO_BYTES_PER_ENTRY
        return encoded

    def convert(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = T.flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        word_ids, words = T.factorize(T.unflatten_bytes(data, word_offsets))
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _SHORT_PLAIN_WORD
        )
        other_tokens = self._recall(words.filter(pc.invert(is_plain)))
        plain_tokens = (self._convert_plain or self._recall)(words.filter(is_plain))
        positions = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        encoded, encoded_offsets = T.flatten_bytes(
            pa.concat_arrays([other_tokens, plain_tokens]).take(positions[word_ids])
        )
        return T.unflatten_bytes(
            encoded, encoded_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._size > _MEMO_BYTES:
            self.clear()
            self._size = 0
        encoded_words = list(
            map(self.__getitem__, words.to_numpy(zero_copy_only=False))
        )
        return pa.array(encoded_words, pa.large_binary())


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets to split at: between texts, before a space or newline that follows
    non-whitespace, and before a ``_PUNCTUATION`` character that follows an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_non_space = previous > 0x20
    after_non_space[1:] &= previous[:-1] != 0xC2
    after_non_space[2:] &= (previous[:-2] < 0xE1) | (previous[:-2] > 0xE3)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    candidates = np.flatnonzero(
        after_letter & (current > ord(" ")) & (current < ord("A"))
    )
    is_boundary[
        candidates[np.isin(current[candidates], list(_PUNCTUATION.encode()))] + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting with ``_find_word_boundaries`` preserves this tokenizer's output."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and all(symbol in model["vocab"] for symbol in _BYTE_SYMBOLS)
        and not any(map(model.get, unsupported_options))
        and not any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}")
            or token["content"].isalpha()
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )
