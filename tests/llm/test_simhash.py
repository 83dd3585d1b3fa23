import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from shelfwatch.llm import queries
from shelfwatch.llm.bit_planes import find_close_pairs
from shelfwatch.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    read,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_pairs(fingerprints, radius=2):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(member_ids, default=None)


def generate_clustered_fingerprints(seed, count, num_variable_bits):
    """Generate distinct fingerprints by flipping a few variable bits of three cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_masks = [
        1 << 63,
        *(1 << bit for bit in rng.sample(range(63), num_variable_bits)),
    ]
    fingerprints = (
        rng.choice(centres) ^ sum(rng.sample(bit_masks, rng.randrange(7)))
        for _ in range(count)
    )
    return list(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_close_pairs_per_bucket_match_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 500, 12) + [0, 0]
    bucket_offsets = [0, 1, 3, 64, 65, 200, len(fingerprints)]
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_offsets), radius
    )
    expected = [
        (i, j)
        for start, end in pairwise(bucket_offsets)
        for i, j in combinations(range(start, end), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize(
    "simhash", [SimHash(), SimHash(bucket_size=8), SimHash(3, 3, 32)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, at_scale, simhash
):
    fingerprints = [fp - 2**63 for fp in generate_clustered_fingerprints(0, 600, 24)]
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    expected = find_connected_components(
        fingerprints, reference_hamming_pairs(fingerprints, simhash.max_distance)
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        find_connected_components(
            fingerprints, link_fingerprints(df, simhash).collect()
        )
        == expected
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(read(sample_dir).itertuples(index=False))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark, odd_dir, no_docs):
    assert_same_rows(
        queries.near_duplicates(spark, odd_dir),
        reference_duplicate_groups(EDGE_CASE_ROWS),
    )
    assert find_near_duplicates(no_docs).isEmpty()


def test_keeps_one_row_per_duplicate_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = [0, *range(3, 14), None, None, 20, 21, 22, 22, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_deduplicates_skewed_near_duplicate_group(spark, at_scale):
    text = generate_text(0, 3000)
    rows = list(
        enumerate(
            [generate_text(1), *(f"{text} {i % 20}" for i in range(60)), text.upper()]
        )
    )
    canonical_ids = {
        (canonical_id,) for _, _, canonical_id in reference_duplicate_groups(rows)
    }
    assert len(canonical_ids) < 5
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), canonical_ids
    )
