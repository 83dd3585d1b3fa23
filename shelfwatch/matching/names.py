"""Detect near-duplicate listings: items from the same manufacturer with similar names.

Names are compared by the Jaccard similarity of their word sets. Only names that share a signature
(blocking key) are compared, and no qualifying pair is missed:

* Similar short names become equal after deleting up to two words from each. Their signatures are
  these deletion variants, built so that only names that reach the threshold become candidates.
* A long name has too many deletion variants. It must share one of its rarest words with a similar
  name, so those words are its signatures (prefix filtering, Bayardo et al., WWW 2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.feed.items import current_items
from shelfwatch.functions.text import folded, words
from shelfwatch.operators.joins import lookup_join, tiled_join
from shelfwatch.operators.ordered import OrderedGroups
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.session import get_shuffle_partitions
from shelfwatch.storage.scratch import materialize_with_count, materialize

_BUNDLE_ITEMS = 256
_MAX_DROPPED_WORDS = 2

# Floating-point tolerance, so that bounds such as 5 * (1 - 0.8) are not rounded the wrong way.
_SLACK = 1e-9


def similar_item_names(feed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all same-manufacturer pairs of current items with ``similarity >= threshold``."""
    item_groups = _build_item_groups(feed)
    overlap = size(array_intersect("a.words", "b.words"))
    similarity = overlap / (size("a.words") + size("b.words") - overlap)
    candidates = _find_candidate_pairs(item_groups, threshold).withColumn(
        "similarity", similarity
    )
    cross_group_pairs = candidates.where(col("similarity") >= threshold).select(
        "bundle_a", "bundle_b", "a.items", col("b.items").alias("others"), "similarity"
    )
    same_group_pairs = item_groups.where(size("items") > 1).select(
        "bundle", "bundle", "items", "items", lit(1.0)
    )
    return (
        cross_group_pairs.union(same_group_pairs)
        .repartition(get_shuffle_partitions(feed.sparkSession), "bundle_a", "bundle_b")
        .withColumn("item", explode("items"))
        .withColumn("other", explode("others"))
        .where((col("bundle_a") != col("bundle_b")) | (col("item") < col("other")))
        .select(
            least("item", "other").alias("item_key_a"),
            greatest("item", "other").alias("item_key_b"),
            "similarity",
        )
    )


def _build_item_groups(feed: DataFrame) -> DataFrame:
    """Group items by manufacturer and word set into size-capped groups, each compared as a unit."""
    items = materialize(
        current_items(feed, "mfr_name", "item_name").select(
            "item_key",
            folded("mfr_name").alias("maker"),
            sort_array(words("item_name")).alias("words"),
        )
    ).where((col("maker") != "") & (size("words") > 0))
    return materialize(
        OrderedGroups.of(items, ["maker", "words"], ["item_key"])
        .numbered("copy_no")
        .rows()
        .groupBy("maker", "words", ceil(col("copy_no") / _BUNDLE_ITEMS))
        .agg(F.min("item_key").alias("bundle"), collect_list("item_key").alias("items"))
        .select("bundle", "maker", "words", "items", size("words").alias("word_count"))
    )


def _find_candidate_pairs(item_groups: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of item groups sharing a signature, with their contents as ``a`` and ``b``."""
    signatures = materialize(
        _build_deletion_signatures(item_groups, threshold).unionByName(
            _build_rare_word_signatures(item_groups, threshold)
        )
    )
    probe_side = signatures.where("seeks").select(
        "signature", col("bundle").alias("seeker")
    )
    index_side = signatures.where("is_sought").select("signature", "bundle")
    pairs, pair_count = materialize_with_count(
        tiled_join(probe_side, index_side, ["signature"])
        .where(col("seeker") != col("bundle"))
        .select(
            least("seeker", "bundle").alias("bundle_a"),
            greatest("seeker", "bundle").alias("bundle_b"),
        )
        .distinct()
    )
    joined = pairs
    for side in "ab":
        join_key = f"bundle_{side}"
        contents = item_groups.select("bundle", struct("words", "items")).toDF(
            join_key, side
        )
        profile = KeyProfile.of(pairs, [join_key], pair_count)
        joined = lookup_join(joined, contents, [join_key], profile=profile)
    return joined


def _max_unmatched_words(min_overlap_ratio: float) -> Column:
    """Return how many of a name's words can be unmatched while meeting ``min_overlap_ratio``."""
    return floor(col("word_count") * (1 - min_overlap_ratio) + _SLACK).cast("int")


def _build_deletion_signatures(item_groups: DataFrame, threshold: float) -> DataFrame:
    """Build short-name signatures from a deletion variant and the indexed name's deletion count."""
    hashes = col("hashes")
    zero = lit(0).cast("long")

    def xor(left: Column, right: Column) -> Column:
        return left.bitwiseXOR(right)

    def xor_with_subsequent(word_hash: Column, index: Column) -> Column:
        subsequent = F.slice(hashes, index + 2, size(hashes))
        return transform(subsequent, lambda other_hash: xor(word_hash, other_hash))

    # A word set's hash is the XOR of its word hashes, so deleting a word is one more XOR.
    deletion_masks = array(
        array(zero),
        when(col("spare") >= 1, hashes),
        when(col("spare") >= 2, flatten(transform(hashes, xor_with_subsequent))),
    )
    probe_deletions = col("dropped")
    index_deletions = col("sought_dropped")
    similarity = (col("word_count") - probe_deletions) / (
        col("word_count") + index_deletions
    )
    return (
        item_groups.withColumn("spare", _max_unmatched_words(threshold))
        .where(col("spare") <= _MAX_DROPPED_WORDS)
        .withColumn("hashes", transform("words", lambda word: xxhash64("maker", word)))
        .withColumn("whole", aggregate(hashes, zero, xor))
        .select("*", posexplode(deletion_masks).alias("dropped", "ways"))
        .withColumn("sought_dropped", explode(sequence(lit(0), probe_deletions)))
        .where(similarity >= threshold)
        .withColumn("way", explode("ways"))
        .select(
            "bundle",
            xxhash64(col("whole").bitwiseXOR(col("way")), index_deletions).alias(
                "signature"
            ),
            lit(True).alias("seeks"),
            (probe_deletions == index_deletions).alias("is_sought"),
        )
    )


def _build_rare_word_signatures(item_groups: DataFrame, threshold: float) -> DataFrame:
    """Build prefix-filter signatures that match long names to names of equal or shorter length."""
    min_long_name_words = (_MAX_DROPPED_WORDS + 1) / max(1 - threshold, _SLACK)
    occurrences = (
        item_groups.where(
            col("word_count") >= math.floor(min_long_name_words * threshold)
        )
        .withColumn("word", explode("words"))
        .select("bundle", "word_count", xxhash64("maker", "word").alias("signature"))
    )
    frequencies = occurrences.groupBy("signature").count()
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    max_unmatched = _max_unmatched_words(threshold)
    rarity_rank = col("rarity")
    return (
        lookup_join(occurrences, frequencies, ["signature"])
        .groupBy("bundle", "word_count")
        .agg(rarest_first.alias("by_rarity"))
        .select("*", posexplode("by_rarity").alias("rarity", "signature"))
        .where(rarity_rank <= max_unmatched)
        .select(
            "bundle",
            "signature",
            (max_unmatched > _MAX_DROPPED_WORDS).alias("seeks"),
            # The shorter name of a pair has a higher overlap ratio, so index a shorter prefix.
            (
                rarity_rank <= _max_unmatched_words(2 * threshold / (1 + threshold))
            ).alias("is_sought"),
        )
    )
