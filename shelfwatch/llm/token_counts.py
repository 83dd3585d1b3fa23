"""Exact token counts for every prefix of a text, computed with dynamic programming.

Removing the last token of a BPE encoding gives the encoding of a shorter prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is. So exactly one of the tokens
ending at a position can follow the last token of the preceding prefix, and the count at that
position is that prefix's count plus one. With the table of counts, truncating a text or fitting it
to a token budget is a lookup.

Counts are not monotonic: appending a character can merge several tokens into one.
"""

import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from shelfwatch.llm import texts as T
from shelfwatch.llm.merges import NO_MERGE_RANK, Merges
from shelfwatch.llm.tokens import (
    PLAIN_WORD,
    WORD_SLICE_BYTES,
    WordwiseEncoder,
    to_byte_symbols,
    broadcast_tokenizer,
    load_merges,
    load_tokenizer,
)

_PAIR_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame,
    budgets: Sequence[int] = (),
    with_table: bool = False,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars`` for each input row.

    ``fitting_chars`` holds the length of the longest prefix that fits each token budget in
    ``budgets``. ``with_table`` adds ``prefix_tokens``, the token counts of the prefixes of 1, 2, ...
    characters, which can be stored and queried with ``tokens_in_prefix`` and ``longest_prefix``.

    No special tokens are added, but any that appear in a text count as one token each. Null text is
    treated as empty and has no tokens. Rows are processed independently, without a shuffle.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def setup() -> T.TextFunction:
        compute_deltas = make_prefix_delta_counter(tokenizer.value)
        return lambda texts: _summarize_prefix_counts(
            compute_deltas(texts), budgets, with_table
        )

    schema = (
        "n_tokens long, fitting_chars array<long>"
        + ", prefix_tokens array<int>" * with_table
    )
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        T.map_texts(setup, schema, WORD_SLICE_BYTES).alias("answers"),
    ).select("doc_id", "n_bytes", "answers.*")


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``max_chars`` characters."""
    last_index = least(max_chars, size(prefix_tokens)).cast("int") - 1
    return coalesce(get(prefix_tokens, last_index), lit(0))


def longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= budget, i + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def make_prefix_delta_counter(definition: str) -> T.TextFunction:
    """Build a function that returns each text's per-character token count deltas as int32."""
    plain_counter = _PlainPrefixCounter(load_merges(definition))
    vectorized_fn = plain_counter.steps if plain_counter.is_exact else None
    return WordwiseEncoder(_PrefixCounter(definition).steps, vectorized_fn).convert


def _summarize_prefix_counts(
    deltas: pa.Array, budgets: Sequence[int], with_table: bool
) -> pa.Array:
    """Compute the cumulative sum of each text's deltas and derive the output fields from it."""
    data, byte_bounds = T.flatten_bytes(deltas)
    starts = byte_bounds[:-1] // 4
    ends = byte_bounds[1:] // 4
    cumulative = T.sizes_to_bounds(data.view("<i4"))
    counts = cumulative[1:] - np.repeat(cumulative[starts], ends - starts)

    max_chars = np.zeros((len(deltas), len(budgets)), np.int64)
    for i, budget in enumerate(budgets):
        valid_ends = np.append(0, np.flatnonzero(counts <= budget) + 1)
        max_chars[:, i] = np.maximum(
            valid_ends[np.searchsorted(valid_ends, ends, "right") - 1] - starts, 0
        )
    fields = {
        "n_tokens": cumulative[ends] - cumulative[starts],
        "fitting_chars": pa.array(max_chars.tolist(), pa.list_(pa.int64())),
    }
    if with_table:
        fields["prefix_tokens"] = pa.ListArray.from_arrays(
            byte_bounds // 4, counts.astype("i4")
        )
    return T.struct_array(**fields)


class _PlainPrefixCounter:
    """Vectorized prefix token counter for plain words, advancing one byte position at a time.

    The last token is built up from the new byte rather than searched for. A token merges with a
    right descendant of the previous token if that merge ranks before the one that consumed the
    descendant. The result is exact (``is_exact``) if every token is produced by a single merge that
    ranks after the merges producing its children.
    """

    def __init__(self, merges: Merges):
        self._merges = merges
        ranks = np.arange(len(merges.merged))
        vocab_size = (
            np.hstack([merges.byte_ids, merges.left, merges.right, merges.merged]).max()
            + 1
        )
        self._made_by = rank_by_token = np.full(vocab_size, -1)
        rank_by_token[merges.merged] = ranks
        in_order = (
            np.maximum(rank_by_token[merges.left], rank_by_token[merges.right]) < ranks
        )
        self.is_exact = bool(np.all(in_order & (rank_by_token[merges.merged] == ranks)))
        self._sizes = np.ones(vocab_size, np.int64)
        for left, right, merged in zip(merges.left, merges.right, merges.merged):
            self._sizes[merged] = self._sizes[left] + self._sizes[right]

    def steps(self, words: pa.Array) -> pa.Array:
        data, bounds = T.flatten_bytes(words)
        counts = self._counts(data, bounds)
        byte_deltas = np.diff(counts, prepend=0)
        byte_deltas[bounds[:-1]] = 1
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_deltas = T.segment_sum(byte_deltas, np.append(char_starts, len(data)))
        return T.unflatten_bytes(
            char_deltas.astype("<i4"), 4 * np.searchsorted(char_starts, bounds)
        )

    def _counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token count of the word prefix ending at each byte, inclusive."""
        last_tokens = self._merges.byte_ids[data]
        counts = np.ones(len(data), np.int64)
        word_sizes = np.diff(bounds)
        for position in range(1, word_sizes.max(initial=0)):
            ends = bounds[:-1][word_sizes > position] + position
            while len(ends):
                prev_ends = ends - self._sizes[last_tokens[ends]]
                counts[ends] = counts[prev_ends] + 1
                ranks = self._first_merges(last_tokens[prev_ends], last_tokens[ends])
                ends = ends[ranks != NO_MERGE_RANK]
                merged = self._merges.merged[ranks[ranks != NO_MERGE_RANK]]
                last_tokens[ends], counts[ends] = merged, 1
                ends = ends[self._sizes[merged] <= position]
        return counts

    def _first_merges(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's merge rank with its left token or that token's right descendants."""
        first_ranks = np.full(len(tokens), NO_MERGE_RANK)
        active_rows = np.arange(len(tokens))
        parent_ranks = NO_MERGE_RANK
        while len(active_rows):
            ranks = self._merges.rank_of(left_tokens, tokens[active_rows])
            eligible = np.flatnonzero(ranks < parent_ranks)
            first_ranks[active_rows[eligible]] = ranks[eligible]
            non_leaf = np.flatnonzero(self._made_by[left_tokens] >= 0)
            active_rows = active_rows[non_leaf]
            parent_ranks = self._made_by[left_tokens[non_leaf]]
            left_tokens = self._merges.right[parent_ranks]
        return first_ranks


class _PrefixCounter:
    """Prefix token counter for arbitrary words. Count lists start with the empty prefix."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        pattern = "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        self._special = re.compile(pattern or "(?!)")

    def steps(self, word: str) -> bytes:
        """Return the per-character token count deltas, packed as 32-bit integers."""
        counts = (
            self._piece_counts(word)
            if PLAIN_WORD.fullmatch(word)
            else self._counts(word)
        )
        return struct.pack(f"<{len(word)}i", *(b - a for a, b in pairwise(counts)))

    def _counts(self, word: str) -> list[int]:
        counts, start = [0], 0
        for special in self._special.finditer(word):
            # An incomplete special token is tokenized as ordinary text.
            ordinary_counts = self._ordinary_counts(word[start : special.end() - 1])
            counts += [counts[start] + count for count in ordinary_counts[1:]]
            counts.append(counts[special.start()] + 1)
            start = special.end()
        return counts + [
            counts[start] + count for count in self._ordinary_counts(word[start:])[1:]
        ]

    def _ordinary_counts(self, text: str) -> list[int]:
        counts, total = [0], 0
        prev_piece, prev_total = "", 0
        for _, (start, end) in self._split(text):
            piece = text[start:end]
            piece_counts = self._piece_counts(piece)
            counts += [total + count for count in piece_counts[1:]]
            # The pre-tokenizer splits a prefix differently from the full text in two cases:
            # trailing whitespace stays in one piece, and an incomplete contraction is split.
            if prev_piece.isspace() and piece[0].isspace():
                counts[start + 1] = prev_total + self._total(prev_piece + piece[0])
            if len(piece) == 3 and piece[0] == "'":
                counts[start + 2] = total + self._total(piece[:2])
            prev_piece, prev_total, total = piece, total, total + piece_counts[-1]
        return counts

    def _total(self, text: str) -> int:
        return sum(
            self._piece_counts(text[start:end])[-1]
            for _, (start, end) in self._split(text)
        )

    def _piece_counts(self, piece: str) -> list[int]:
        """Count prefix tokens by dynamic programming over the bytes of one pre-tokenized piece."""
        symbols = to_byte_symbols(piece)
        last_tokens, counts, next_end = [""], [0], 0
        for end, token in self._vocabulary.iter(symbols):
            if end == next_end:
                start = end + 1 - len(token)
                if self._can_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    next_end += 1
        if len(symbols) == len(piece):
            return counts
        return [
            counts[i]
            for i in accumulate((len(char.encode()) for char in piece), initial=0)
        ]

    def _stay_apart(self, prev_token: str, token: str) -> bool:
        """Return whether the token pair is unchanged by re-encoding. ``prev_token`` may be empty."""
        encoded = [part.value for part in self._merge(prev_token + token)]
        return encoded == ([prev_token, token] if prev_token else [token])
