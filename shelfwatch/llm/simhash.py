"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before comparison, then bucketed so that every pair within the maximum
distance shares a bucket. Each bucket is searched with a bit-sliced scan. Oversized buckets are
split recursively by the same rule, so no match is lost and no task processes a large group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    to_json,
)

from shelfwatch.llm import texts as T
from shelfwatch.llm.bit_planes import find_close_pairs
from shelfwatch.llm.documents import document_key, row_struct
from shelfwatch.operators.graphs import connected_components
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.storage.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``bucket_size`` caps fingerprints per bucket without affecting results."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError("shingles need a word, and a distance cannot be negative")
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "buckets cannot be divided below 2 ** max_distance fingerprints"
            )


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. A text shorter than the shingle size forms a single shingle.
    Null or blank texts have fingerprint zero, which is matched like any other. ``component_id`` is
    the minimum id in the connected component, or null if all its ids are null. Rows are not linked
    just because they share an id.
    """
    fingerprints, groups, profile = _group(docs, simhash)
    return lookup_join(
        fingerprints, groups.drop("key"), ["fingerprint"], "inner", profile
    ).select("key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, preserving all columns."""
    _, groups, _ = _group(docs, simhash)
    leaders = groups.where("key = leader").select("key")
    # Rows with the same document key may differ in other columns, so break ties deterministically.
    tiebreaker = to_json(col("row").dropFields("text"))
    by_key = docs.select(document_key(), row_struct()).groupBy("key")
    return (
        by_key.agg(min_by("row", tiebreaker).alias("row"))
        .join(leaders, "key")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return (``node``, ``target``) edges between distinct fingerprints.

    The edges produce the same connected components as linking every pair within ``max_distance``.
    """

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_spanning_edges(batch["members"], simhash.max_distance)

    return _build_buckets(fingerprints, simhash).mapInArrow(
        scan_buckets, "node long, target long"
    )


def _group(
    docs: DataFrame, simhash: SimHash
) -> tuple[DataFrame, DataFrame, KeyProfile]:
    """Return the per-row fingerprints, the distinct fingerprints, and their hot-key profile.

    Each distinct fingerprint has the minimum ``key`` of its rows, and the minimum key of its
    component as ``leader``.
    """
    fingerprint = T.map_texts(
        lambda: partial(_compute_fingerprints, simhash.shingle_words), "long"
    )
    fingerprints, row_count = materialize_with_count(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        ),
        coalesce(F.max("copies"), lit(0)).alias("copies"),
    )
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), simhash)
    )
    with_roots = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "key", coalesce("root", "fingerprint").alias("root"))
    )
    leaders = materialize(with_roots.groupBy("root").agg(F.min("key").alias("leader")))
    root_profile = KeyProfile.of(with_roots, ["root"], row_count)
    groups = lookup_join(with_roots, leaders, ["root"], "inner", root_profile)
    return (
        fingerprints,
        groups,
        KeyProfile.of(fingerprints, ["fingerprint"], metrics.copies),
    )


def _build_buckets(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Build buckets of 2 to ``bucket_size`` ``members`` so that every close pair shares a bucket.

    A bucket holds fingerprints that are equal under a bit mask. The remaining bits are split into
    ``max_distance + 1`` bands. By the pigeonhole principle, a close pair also matches on a whole
    band, and so shares a bucket under an extended mask. Splitting terminates because buckets of
    distinct fingerprints must shrink as the unmasked bits run out.
    """
    bucket_keys = ["mask", "masked"]
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("long")), {0}
    levels = []
    while True:
        extended_masks = {
            mask: _extend_mask(mask, simhash.max_distance + 1) for mask in masks
        }
        bucketed = pending.select(
            "fingerprint", explode(_lookup_extended_masks(extended_masks)).alias("mask")
        )
        masks = set().union(*extended_masks.values())
        if len(masks) < sum(map(len, extended_masks.values())):
            # With few unmasked bits left, different extensions can produce the same mask.
            bucketed = bucketed.distinct()
        bucketed = bucketed.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes, largest = materialize_with_metrics(
            bucketed.groupBy(*bucket_keys)
            .agg(count("*").alias("size"))
            .where("size > 1"),
            coalesce(F.max("size"), lit(0)).alias("size"),
        )
        profile = KeyProfile.of(bucketed, bucket_keys, largest.size)
        with_sizes = lookup_join(bucketed, sizes, bucket_keys, "inner", profile)
        levels.append(with_sizes.where(col("size") <= simhash.bucket_size))
        if largest.size <= simhash.bucket_size:
            members = collect_set("fingerprint").alias("members")
            return (
                reduce(DataFrame.union, levels)
                .groupBy(*bucket_keys)
                .agg(members)
                .select("members")
            )
        oversized = with_sizes.where(col("size") > simhash.bucket_size)
        pending = materialize(oversized.select("fingerprint", "mask"))


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Extend a signed mask with each of ``num_bands`` interleaved bands of its unset bits."""
    unset_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -1 << 63)
        if not mask & value
    ]
    return [mask | sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _lookup_extended_masks(extended_masks: dict[int, list[int]]) -> Column:
    """Look up the extensions of each row's ``mask``, using a SQL string to make one JVM call."""
    entries = (
        f"{mask}L, array({', '.join(f'{value}L' for value in values)})"
        for mask, values in extended_masks.items()
    )
    return expr(f"map({', '.join(entries)})[mask]")


def _build_spanning_edges(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within these buckets."""
    members = buckets.flatten().to_numpy()
    bounds = T.sizes_to_bounds(pc.list_value_length(buckets).to_numpy())
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(members.view(np.uint64), bounds, max_distance):
        roots = _union_components(roots, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "target": nodes[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of linked nodes in a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = T.split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    data, offsets = T.flatten_bytes(padded_words)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)

    first_words = T.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[first_words].tolist(), ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    # A per-text histogram of each hash byte counts the votes for eight bits at once.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    votes = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
