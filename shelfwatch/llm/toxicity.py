"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017).

Each word and its character n-grams are hashed to embeddings. A text is represented by the mean of
its embeddings and classified by a linear softmax layer, trained jointly with the embeddings.
An unseen misspelling of an insult still shares most n-grams with the correct spelling.

Toxicity depends on a few percent of a text's words, so the model would overfit thousands of benign
subwords before learning them. Only subwords that are significantly more frequent in toxic texts
get a dedicated embedding, with a learning rate scaled by that evidence. The rest share one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, sqrt, xxhash64

from shelfwatch.llm import texts as T
from shelfwatch.operators.joins import lookup_join
from shelfwatch.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_BUCKET_BITS = 22
_NGRAM_SIZES = range(3, 7)
_STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Fibonacci hashing: an odd multiplier (2 ** 64 / golden ratio) that mixes input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A subword is selected if the lower bound of its toxic-to-clean log frequency ratio exceeds this.
_MIN_EVIDENCE = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sample_per_class`` caps the distinct labelled texts per class.

    Every discriminative subword in the sample gets an embedding; their number is not capped.
    """

    sample_per_class: int = 8000
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights. ``vectors[i + 1]`` embeds ``buckets[i]``; the rest share ``vectors[0]``."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Texts are deduplicated and treated as toxic if any of their labels is toxic. Null labels and IDs
    are ignored. If a class has no examples, all texts get the same score (0.5 with no labels).
    """
    with scratch_scope():
        sample = materialize(_sample_per_class(docs, labels, config))
        buckets, evidence = _select_discriminative_subwords(sample)
        bags = sample.mapInArrow(
            partial(_build_subword_bags, buckets),
            "draw long, toxic int, rows array<int>, shares array<float>",
        )
        return _fit(bags.toArrow().sort_by("draw"), buckets, evidence, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted toxicity probability, for each input row.

    Texts that are null or have no words score the same as texts with only benign words. Each text
    is scored in full and independently, without a shuffle.
    """
    # The output layer is linear, so logits can be precomputed per embedding and then averaged.
    logits = model.vectors @ model.output + model.bias
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.buckets, logits[:, 1] - logits[:, 0])
    )

    def make_scorer() -> T.TextFunction:
        buckets, margins = broadcast_model.value
        return partial(_score, _build_bucket_index(buckets), margins)

    return docs.select("doc_id", T.map_texts(make_scorer, "double").alias("score"))


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts per class in seeded hash order. Only sampled texts are shuffled."""
    text_hash = xxhash64(lit(config.seed), "text").alias("draw")
    any_toxic = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    labels = materialize(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(any_toxic)
    )
    doc_hashes = materialize(
        docs.select(col("doc_id").cast("long"), text_hash).dropna()
    )
    labelled = (
        lookup_join(doc_hashes, labels.dropna(), ["doc_id"])
        .groupBy("draw")
        .agg(any_toxic)
    )
    class_samples = (
        labelled.where(col("toxic") == label)
        .orderBy("draw")
        .limit(config.sample_per_class)
        for label in (0, 1)
    )
    texts = docs.select(text_hash, T.clean_text().alias("text"))
    return texts.join(broadcast(DataFrame.union(*class_samples)), "draw").distinct()


def _select_discriminative_subwords(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return selected hash buckets and lower bounds on their toxic-to-clean log frequency ratio."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for row_slice in T.iter_text_slices(batch["text"]):
                words, word_ids, subwords = _extract_subwords(batch["text"][row_slice])
                # Count each word once per text so one repetitive text cannot skew the selection.
                text_word_pairs = pc.unique(words.owners << 32 | word_ids).to_numpy()
                labels = batch["toxic"][row_slice].to_numpy()[text_word_pairs >> 32]
                for label in (0, 1):
                    class_word_ids = text_word_pairs[labels == label] & 0xFFFFFFFF
                    doc_freqs = np.bincount(
                        class_word_ids, minlength=len(subwords.bounds) - 1
                    ).astype(np.int32)
                    np.add.at(
                        counts[label],
                        subwords.values.to_numpy(),
                        doc_freqs[subwords.owners],
                    )
        seen = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    counts, totals = materialize_with_metrics(
        sample.mapInArrow(count_subwords, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        F.sum("clean").alias("clean"),
        F.sum("toxic").alias("toxic"),
    )
    if not totals.clean or not totals.toxic:
        return np.empty(0, np.int64), np.empty(0)
    smoothed_clean = col("clean") + 0.5
    smoothed_toxic = col("toxic") + 0.5
    log_ratio = log(smoothed_toxic / smoothed_clean * (totals.clean / totals.toxic))
    evidence = (log_ratio - 2 * sqrt(1 / smoothed_toxic + 1 / smoothed_clean)).alias(
        "evidence"
    )
    selected = counts.select("bucket", evidence).where(col("evidence") > _MIN_EVIDENCE)
    # Safe to collect: there is at most one row per hash bucket.
    selected_table = selected.toArrow().sort_by("bucket")
    return selected_table["bucket"].to_numpy(), selected_table["evidence"].to_numpy()


def _build_subword_bags(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's dedicated embedding indices (``rows``) and their relative frequencies
    among all of its subwords (``shares``)."""
    row_of = _build_bucket_index(buckets)
    for batch in batches:
        for row_slice in T.iter_text_slices(batch["text"]):
            words, word_ids, subwords = _extract_subwords(batch["text"][row_slice])
            subword_totals = T.segment_sum(
                np.diff(subwords.bounds)[word_ids], words.bounds
            )
            embedding_ids = row_of[subwords.values.to_numpy()]
            selected_offsets = T.sizes_to_bounds(
                T.segment_sum(embedding_ids > 0, subwords.bounds)
            )
            sizes = np.diff(selected_offsets)[word_ids]
            selected_ids = embedding_ids[embedding_ids > 0][
                T.concat_ranges(selected_offsets[word_ids], sizes)
            ]
            packed_keys = np.repeat(words.owners, sizes) << 32 | selected_ids
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            offsets = np.searchsorted(
                packed_keys >> 32, np.arange(len(subword_totals) + 1)
            )
            frequencies = (counts / subword_totals[packed_keys >> 32]).astype(
                np.float32
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"][row_slice],
                    "toxic": batch["toxic"][row_slice],
                    "rows": pa.ListArray.from_arrays(
                        offsets, packed_keys.astype(np.int32)
                    ),
                    "shares": pa.ListArray.from_arrays(offsets, frequencies),
                }
            )


def _fit(
    bags: pa.Table, buckets: np.ndarray, evidence: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize class-balanced cross-entropy with full-batch Adam."""
    labels = bags["toxic"].to_numpy()
    id_lists = bags["rows"].combine_chunks()
    text_ids = pc.list_parent_indices(id_lists).to_numpy()
    embedding_ids = id_lists.flatten().to_numpy()
    frequencies = bags["shares"].combine_chunks().flatten().to_numpy()
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]

    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(buckets) + 1, config.dimensions))
    output_weights = rng.normal(size=(config.dimensions, 2))
    bias = np.zeros(2)
    lr_scales = np.append(0, evidence / evidence.max(initial=1))[:, None]
    optimizers = _Adam(vectors, lr_scales), _Adam(output_weights), _Adam(bias)
    for _ in range(config.steps):
        # A two-class softmax depends only on the difference between the logits.
        weight_diff = output_weights[:, 1] - output_weights[:, 0]
        margins = np.bincount(
            text_ids, frequencies * (vectors @ weight_diff)[embedding_ids], len(labels)
        )
        errors = (_sigmoid(margins + bias[1] - bias[0]) - labels) * sample_weights
        embedding_errors = np.bincount(
            embedding_ids, frequencies * errors[text_ids], len(vectors)
        )
        gradients = (
            np.outer(embedding_errors, weight_diff),
            np.outer(embedding_errors @ vectors, [-1, 1]),
            errors.sum() * np.array([-1, 1]),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, config.learning_rate)
    return ToxicityModel(buckets, vectors, output_weights, bias)


class _Adam:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray, lr_scales: np.ndarray | float = 1.0):
        self._values, self._speeds = params, lr_scales
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        denom = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= (
            learning_rate / (1 - 0.9**self._steps) * self._speeds * self._mean / denom
        )


def _score(row_of: np.ndarray, margins: np.ndarray, texts: pa.Array) -> pa.Array:
    words, word_ids, subwords = _extract_subwords(texts)
    margin_deltas = (margins - margins[0])[row_of[subwords.values.to_numpy()]]
    delta_sums = T.segment_sum(
        T.segment_sum(margin_deltas, subwords.bounds)[word_ids], words.bounds
    )
    subword_totals = T.segment_sum(np.diff(subwords.bounds)[word_ids], words.bounds)
    return pa.array(_sigmoid(margins[0] + delta_sums / np.maximum(subword_totals, 1)))


def _extract_subwords(texts: pa.Array) -> tuple[T.Terms, np.ndarray, T.Terms]:
    """Return the words, their factorized IDs, and each distinct word's subword hash buckets."""
    words = T.split_words(pc.utf8_lower(texts))
    word_ids, distinct_words = T.factorize(pc.ascii_trim(words.values, _STRIP_CHARS))
    padded_words = pc.binary_join_element_wise(
        "<", distinct_words.cast(pa.string()), ">", ""
    )
    chars = np.frombuffer(
        T.flatten_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    offsets = T.sizes_to_bounds(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(chars))

    # One row per character: hashes of the n-grams starting there, then a slot for the word hash.
    hashes = np.zeros((len(chars), len(_NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(hashes.shape, bool)
    rolling_hash = np.zeros(len(chars), np.uint64)
    for size in range(1, _NGRAM_SIZES.stop):
        rolling_hash = (
            rolling_hash + np.roll(chars, 1 - size) * (remaining_chars >= size)
        ) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            hashes[:, size - _NGRAM_SIZES.start] = rolling_hash >> 64 - _BUCKET_BITS
            is_valid[:, size - _NGRAM_SIZES.start] = remaining_chars >= size
    word_hashes = T.segment_sum(
        (rolling_hash ^ rolling_hash >> 32).view(np.int64), offsets
    ).view(np.uint64)
    hashes[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        word_hashes * _HASH_MULTIPLIER >> 64 - _BUCKET_BITS,
        True,
    )
    subword_counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
    return (
        words,
        word_ids,
        T.Terms(pa.array(hashes[is_valid]), T.sizes_to_bounds(subword_counts)),
    )


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(buckets)))
    bucket_index[buckets] = np.arange(1, len(buckets) + 1)
    return bucket_index


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
