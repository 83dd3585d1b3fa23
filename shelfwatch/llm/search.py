"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Queries and candidates are partitioned into blocks of bounded size, and each pair of a query block
and a candidate block forms a tile. A tile builds an inverted index of its candidates one shard at a
time, accumulates each query term's weighted postings into dense score arrays, and selects the top k
with a partial sort. Results are merged within the tile and then across tiles. Neither side is
broadcast, so both can be arbitrarily large. Each vector is shuffled once per block of the other
side, so blocks are large, while shards are small enough to fit in the CPU cache.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from shelfwatch.session import get_shuffle_partitions
from shelfwatch.storage.scratch import materialize_with_metrics

# Vectors with more terms than this count as multiple rows when sizing blocks.
_TERMS_PER_ROW = 64
_SHARD_ROWS = 4096
# Tiles are hash-partitioned, so each partition needs several to avoid skew.
_TILES_PER_PARTITION = 4

# Number of scores accumulated per batch, small enough to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 16
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` into a sparse vector of ``terms`` and non-zero ``weights``.

    Each term is a dimension index with weight ``floor(scale * x)``. Rows with a null ``vec_id``, a
    null vector, or a null or non-finite component are dropped. Vector lengths may differ.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    return (
        embeddings.where(col("vec_id").isNotNull() & is_finite)
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry.weight != 0).alias("entries"),
        )
        .select("vec_id", "entries.term", "entries.weight")
        .toDF("vec_id", "terms", "weights")
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 1 << 15
) -> DataFrame:
    """Return the top ``k`` candidates per query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must have the schema returned by ``quantize``, with no duplicate terms in a row.
    Candidates with the same id as the query are excluded. Ties are broken by the smaller id, and a
    candidate with no shared terms scores 0. Duplicate candidate rows are ranked separately, and
    duplicate query rows each get their own results. The result is empty if either input is empty.
    The search fails if scores could overflow. ``block_rows`` limits how many rows a task holds from
    each side and does not affect the result.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries, query_blocks = _assign_blocks(queries, "query_block", block_rows)
    target_blocks = (
        _TILES_PER_PARTITION
        * get_shuffle_partitions(queries.sparkSession)
        / query_blocks
    )
    candidates, candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows, target_blocks
    )

    def group_by_tile(df: DataFrame, other_block_col: str, num_blocks: int):
        block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        return df.withColumn(other_block_col, block_ids).groupBy(
            "query_block", "candidate_block"
        )

    tile_matches = (
        group_by_tile(queries, "candidate_block", candidate_blocks)
        .cogroup(group_by_tile(candidates.drop("row"), "query_block", query_blocks))
        .applyInArrow(
            lambda query_table, candidate_table: _search_tile(
                query_table, candidate_table, k
            ),
            "row long, query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    ranked = tile_matches.withColumn("rank", rank).where(col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int, target_blocks: float = 1
) -> tuple[DataFrame, int]:
    """Assign rows evenly to blocks, regardless of their ids, by hashing a generated row id.

    The row id is materialized so that it stays stable. To reach ``target_blocks``, blocks may
    shrink below ``block_rows``, down to the size of one shard.
    """
    row_id = monotonically_increasing_id().alias("row")
    row_cost = greatest(size("terms") / _TERMS_PER_ROW, lit(1.0))
    materialized, metrics = materialize_with_metrics(
        vectors.select(col("vec_id").cast("long"), "terms", "weights", row_id),
        coalesce(F.sum(row_cost), lit(1.0)).alias("rows"),
    )
    num_blocks = math.ceil(
        max(metrics.rows / block_rows, min(target_blocks, metrics.rows / _SHARD_ROWS))
    )
    return (
        materialized.withColumn(block_col, pmod(F.hash("row"), lit(num_blocks))),
        num_blocks,
    )


class _Postings(NamedTuple):
    rows: np.ndarray
    weights: np.ndarray


def _build_inverted_index(vectors: pa.Table) -> dict[int, _Postings]:
    """Map each term to its posting list of row indices and weights."""
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    weights = vectors["weights"].combine_chunks().flatten().to_numpy().astype(np.int64)
    order = np.argsort(terms, kind="stable")
    distinct, starts = np.unique(terms[order], return_index=True)
    split = partial(np.split, indices_or_sections=starts[1:])
    return dict(
        zip(
            distinct.tolist(), map(_Postings, split(rows[order]), split(weights[order]))
        )
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if _max_norm(queries) * _max_norm(candidates) >= 2.0**62:
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    top_matches = np.empty((4, 0), np.int64)
    for start in range(0, len(candidates), _SHARD_ROWS):
        shard_matches = _search_shard(queries, candidates.slice(start, _SHARD_ROWS), k)
        top_matches = _merge(np.hstack([top_matches, *shard_matches]), k)
    return pa.table(list(top_matches), names=["row", "query_id", "vec_id", "score"])


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top matches as stacked row id, query id, candidate id and score arrays."""
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    index = _build_inverted_index(candidates)
    batch_size = _SCORE_BATCH_SIZE // len(vec_ids)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        row_ids = batch["row"].to_numpy()
        query_ids = batch["vec_id"].to_numpy()
        scores = _accumulate_scores(batch, index, len(vec_ids))
        scores[query_ids[:, None] == vec_ids] = _NO_SCORE
        rows, cols = _select(scores, k)
        yield np.stack(
            [row_ids[rows], query_ids[rows], vec_ids[cols], scores[rows, cols]]
        )


def _merge(matches: np.ndarray, k: int) -> np.ndarray:
    row_ids, _, vec_ids, scores = matches
    order = np.lexsort((vec_ids, -scores, row_ids))
    rank = np.arange(len(order)) - np.searchsorted(row_ids[order], row_ids[order])
    return matches[:, order[rank < k]]


def _accumulate_scores(
    queries: pa.Table, index: dict[int, _Postings], shard_size: int
) -> np.ndarray:
    scores = np.zeros((len(queries), shard_size), np.int64)
    for term, query_postings in _build_inverted_index(queries).items():
        if (postings := index.get(term)) is None:
            continue
        if 8 * len(postings.rows) < shard_size:
            scores[np.ix_(query_postings.rows, postings.rows)] += np.outer(
                query_postings.weights, postings.weights
            )
        else:
            # Densify a long posting list once and reuse it for every query containing the term.
            dense_weights = np.zeros(shard_size, np.int64)
            dense_weights[postings.rows] = postings.weights
            scores[query_postings.rows] += np.outer(
                query_postings.weights, dense_weights
            )
    return scores


def _select(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    above, tied = scores > cutoff, scores == cutoff
    remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1) <= remaining) & (cutoff != _NO_SCORE)
    )


def _max_norm(vectors: pa.Table) -> float:
    weights = vectors["weights"].combine_chunks()
    squares = weights.flatten().to_numpy().astype(float) ** 2
    return (
        np.bincount(pc.list_parent_indices(weights).to_numpy(), squares).max(initial=0)
        ** 0.5
    )
