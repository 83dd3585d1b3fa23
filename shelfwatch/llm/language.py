"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a sample of its labelled text. A document is parsed
greedily into the longest phrases that occur in that sample. Text in the same language matches in
long phrases, so the prediction is the language with the fewest phrases, adjusted for sample size.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from shelfwatch.llm import texts as T
from shelfwatch.storage.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 256

# Parsing is vectorized across many short lanes. Each lane warms up on the end of the previous lane
# to predict its initial state.
_LANE_BYTES, _RUN_UP_BYTES = 256, 48


@dataclass(frozen=True)
class PhraseAutomaton:
    """A suffix automaton that starts a new phrase when the current one cannot be extended.

    A state is its row offset in the flat transition ``table``; ``symbols`` maps bytes to columns.
    Each entry is twice the next state, plus one if the byte starts a phrase.
    """

    symbols: np.ndarray
    table: np.ndarray
    # Cost of encoding a phrase as either a position in the sample or a literal byte.
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> Self:
        alphabet = sorted(set(sample))
        symbols = np.zeros(256, np.uint8)
        width = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, width)
        states = _build_suffix_automaton(sample)
        edges = [
            (state, *edge)
            for state, out_edges in enumerate(states)
            for edge in out_edges.items()
        ]
        sources, labels, targets = np.array(edges, np.int64).reshape(-1, 3).T
        table = np.zeros((len(states), width), np.int32)
        table[sources, symbols[labels]] = 2 * width * targets
        table[0] += 1
        table = np.where(table > 0, table, table[0])
        return cls(symbols, table.ravel(), float(np.log2(len(sample) + 256)))

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag the bytes that start a phrase. The result is identical to a sequential parse."""
        symbols = self.symbols[np.pad(data, (0, -len(data) % _LANE_BYTES))]
        lanes = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        initial_states = np.zeros(lanes.shape[1], np.int32)
        initial_states[1:] = (
            self._walk(lanes[-_RUN_UP_BYTES:, :-1], initial_states[1:])[-1] >> 1
        )
        lane_entries = self._walk(lanes, initial_states)
        mispredicted_lanes = (
            np.flatnonzero(lane_entries[-1, :-1] >> 1 != initial_states[1:]) + 1
        )
        entries = lane_entries.T.ravel()
        self._correct(entries, symbols, mispredicted_lanes * _LANE_BYTES)
        return entries[: len(data)] & 1

    def _correct(
        self, entries: np.ndarray, symbols: np.ndarray, starts: np.ndarray
    ) -> None:
        """Reparse in place from each mispredicted start until it converges with ``entries``."""
        entries, symbols, table = map(memoryview, (entries, symbols, self.table))
        for start in starts:
            for pos in range(start, len(entries)):
                entry = table[(entries[pos - 1] >> 1) + symbols[pos]]
                if entry == entries[pos]:
                    break
                entries[pos] = entry

    def _walk(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        entries = np.empty(symbols.shape, np.int32)
        for step_symbols, step_entries in zip(symbols, entries):
            states = (
                self.table.take(states + step_symbols, out=step_entries, mode="clip")
                >> 1
            )
        return entries


def train_language_automata(
    docs: DataFrame, sample_bytes: int = 1 << 18
) -> dict[str, PhraseAutomaton]:
    """Train one automaton per ``lang`` on at most ``sample_bytes`` of text in total.

    The budget is split evenly across languages, and the automata use a few hundred times as much
    memory. Passages are sampled by hash from across the documents, so duplicates count once and
    row order does not matter. Rows with no language or no letters are ignored.
    """
    labelled = docs.select(col("lang").cast("string"), T.clean_text().alias("text"))
    labelled = labelled.dropna().where(col("text").rlike(_LETTER))
    labelled = labelled.withColumn("draw", xxhash64("text"))
    doc_hashes = materialize(labelled.select("lang", "draw"))
    language_count = doc_hashes.select("lang").distinct().count()
    bytes_per_language = sample_bytes // max(language_count, 1)
    if bytes_per_language < _PASSAGE_CHARS:
        raise ValueError(
            f"{sample_bytes} bytes are too few for {language_count} languages"
        )

    # Sample the minimum hash from each of a fixed number of buckets to avoid a sort.
    bucket_count = 4 * bytes_per_language // _PASSAGE_CHARS
    bucket = pmod("draw", lit(bucket_count))
    min_hash = F.min("draw").alias("draw")
    sampled_hashes = doc_hashes.groupBy("lang", bucket).agg(min_hash)
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    sampled_passages = (
        labelled.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .select("lang", passage.alias("text"))
        .withColumn("draw", xxhash64("lang", "text"))
        .groupBy("lang", bucket)
        .agg(min_hash, min_by("text", "draw").alias("text"))
        .toArrow()
        .sort_by("draw")
    )
    automata = {}
    for lang in sorted(sampled_passages["lang"].unique().to_pylist()):
        texts = sampled_passages.filter(pc.field("lang") == lang)[
            "text"
        ].combine_chunks()
        sample = _normalize_texts(texts)[0].tobytes().replace(b"\0", b" ")
        automata[lang] = PhraseAutomaton.of(sample[:bytes_per_language])
    return automata


def identify_languages(
    docs: DataFrame, automata: dict[str, PhraseAutomaton]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each input row.

    The score (0 to 1) is the predicted language's normalized likelihood, derived from code lengths.
    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` and
    score 0, as do all texts if ``automata`` is empty. Texts are parsed in full, without a shuffle.
    """
    is_classifiable = T.clean_text().rlike(_LETTER) & lit(bool(automata))
    schema = "lang string, score double, bits double"
    prediction = lit(None).cast(f"struct<{schema}>")
    if automata:
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(
            {lang: vars(automata[lang]) for lang in sorted(automata)}
        )
        prediction = T.map_texts(
            lambda: partial(_predict_languages, broadcast_automata.value), schema
        )
    return docs.select(
        "doc_id", when(is_classifiable, prediction).alias("best")
    ).select(
        "doc_id",
        coalesce("best.lang", lit(UNDETERMINED)).alias("lang_pred"),
        coalesce("best.score", lit(0.0)).alias("score"),
        col("best.bits").alias("bits_per_byte"),
    )


def _predict_languages(automata: dict[str, dict], texts: pa.Array) -> pa.Array:
    data, bounds = _normalize_texts(texts)
    bits = np.empty((len(automata), len(texts)))
    for lang_idx, fields in enumerate(automata.values()):
        automaton = PhraseAutomaton(**fields)
        phrase_counts = T.segment_sum(automaton.phrase_starts(data), bounds) - 1
        bits[lang_idx] = phrase_counts * automaton.bits_per_phrase
    min_bits = bits.min(axis=0)
    return T.struct_array(
        lang=pa.array(list(automata)).take(bits.argmin(axis=0)),
        score=1 / np.exp2(min_bits - bits).sum(axis=0),
        bits=min_bits / np.maximum(np.diff(bounds) - 1, 1),
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and text bounds, collapsing runs of ASCII non-letters to one space.

    Each text ends with a zero byte, which occurs in no sample and therefore resets every automaton.
    """
    data, bounds = T.flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    data = np.insert(np.where(is_letter, data, ord(" ")), bounds[1:], 0)
    data = data[(data != ord(" ")) | (np.roll(data, 1) != ord(" "))]
    return data, np.append(0, np.flatnonzero(data == 0) + 1)


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's edges; paths from state 0 are the substrings of ``sample``."""
    edges, links, lengths, last = [{}], [-1], [0], 0

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    for byte in sample:
        suffix = last
        last = add_state({}, 0, lengths[last] + 1)
        while suffix >= 0 and byte not in edges[suffix]:
            edges[suffix][byte] = last
            suffix = links[suffix]
        if suffix < 0:
            continue
        target = links[last] = edges[suffix][byte]
        if lengths[target] > lengths[suffix] + 1:
            clone = add_state(dict(edges[target]), links[target], lengths[suffix] + 1)
            links[target] = links[last] = clone
            while suffix >= 0 and edges[suffix][byte] == target:
                edges[suffix][byte] = clone
                suffix = links[suffix]
    return edges
