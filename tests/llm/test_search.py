import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.search import quantize, top_k_search
from shelfwatch.llm.sql import NEAREST_VECTORS_SQL
from shelfwatch.session import configured
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return quantize(with_conflicting_columns(df))


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), sample_dir, NEAREST_VECTORS_SQL
    )


@pytest.mark.parametrize(("term_count", "block_rows"), [(4, 7), (60, 50)])
def test_tiled_sparse_search_with_ties_matches_brute_force(
    spark, term_count, block_rows
):
    rng = random.Random(0)
    vectors = [
        (
            i % 90,
            {
                term: rng.choice([-2, -1, 1])
                for term in rng.sample(range(term_count), i % 5)
            },
        )
        for i in range(100)
    ]
    df = spark.createDataFrame(
        [(vec_id, [*vector], [*vector.values()]) for vec_id, vector in vectors],
        SPARSE_VECTOR_SCHEMA,
    )
    expected = []
    for query_id, query in (entry for entry in vectors if entry[0] % 4 == 0):
        scores = [
            (
                -sum(weight * candidate.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:5], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    assert_same_rows(
        top_k_search(df.where("vec_id % 4 = 0"), df, 5, block_rows), expected
    )


def test_breaks_ties_by_smallest_id_across_shards_of_large_tile(spark):
    rng = np.random.default_rng(0)
    ids = rng.permutation(40_000)
    vectors = rng.integers(-3, 4, (40_000, 4))
    arrow_table = pa.table({"vec_id": ids, "embedding": vectors.astype(float).tolist()})
    df = quantize(spark.createDataFrame(arrow_table), scale=1)
    expected = []
    for query_id, query in zip(ids[ids < 20].tolist(), vectors[ids < 20]):
        scores = sorted(zip((-vectors @ query).tolist(), ids.tolist()))
        top_k = enumerate([entry for entry in scores if entry[1] != query_id][:5], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        assert_same_rows(top_k_search(df.where("vec_id < 20"), df), expected)


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [1.0, float("-inf")],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.5, 1.0, 9.0]),
        (3, [-1.0]),
        (None, [1.0]),
    ]
    df = embeddings(spark, rows + list(enumerate(invalid_vectors, 4)))
    expected = [(0, 1, 2, 256 * 128 - 256), (0, 2, 1, 0), (0, 3, 3, -65536)]
    assert_same_rows(top_k_search(df.where("vec_id not in (1, 2, 3)"), df), expected)


def test_returns_no_rows_for_self_match_or_empty_input(spark):
    single_row_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    for query_df, candidate_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
    ):
        assert top_k_search(query_df, candidate_df).collect() == []


def test_raises_on_score_overflow(spark):
    overflow_df = embeddings(spark, [(0, [1e10]), (1, [1e10])])
    with pytest.raises(Exception, match="64 bits"):
        top_k_search(overflow_df, overflow_df).collect()
