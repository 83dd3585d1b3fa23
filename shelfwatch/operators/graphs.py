"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.storage.scratch import (
    materialize_with_count,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)


@keeps_only_result
def follow_links(links: DataFrame) -> DataFrame:
    """Follow ``links`` (one ``target`` per ``node``) to a root with no outgoing link.

    Returns each node with its ``root`` and the number of ``hops``, both null if its chain reaches
    a cycle. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    return _resolve_roots(links)


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, as ``root``.

    ``edges`` holds undirected ``node`` and ``target`` pairs. Roots themselves have no output row.
    Each iteration links every node to its minimum neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. This at least halves the node count every two iterations,
    and only edges between different trees are retained.
    """
    edges, edge_count = _canonicalize_edges(edges)
    roots = edges.select("node", col("target").alias("root")).limit(0)
    forests = []
    while edge_count:
        parents = edges.groupBy("node").agg(F.min("target").alias("target"))
        forest = _resolve_roots(parents).select("node", "root")
        forests.append((forest, edge_count))
        edges, edge_count = _canonicalize_edges(
            _replace_with_roots(edges, edge_count, forest, "node", "target")
        )
    # Propagate the final roots backwards, since later iterations merged the roots of earlier ones.
    for index, (forest, max_rows) in enumerate(reversed(forests)):
        if index > 1:
            roots = materialize(roots)
        roots = (
            roots.union(_replace_with_roots(forest, max_rows, roots, "root"))
            if index
            else forest
        )
    return roots


def _resolve_roots(links: DataFrame) -> DataFrame:
    initial_state = {"hops": lit(1).cast("long"), "done": lit(False)}
    pending, pending_count = materialize_with_count(links.withColumns(initial_state))
    resolved = []
    while pending_count:
        next_links = reduce(DataFrame.union, resolved, pending).select(
            col("node").alias("target"),
            struct("target", "hops", "done").alias("onward"),
        )
        profile = KeyProfile.of(pending, ["target"], pending_count)
        state, metrics = materialize_with_metrics(
            lookup_join(pending, next_links, ["target"], "left", profile).select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.done", lit(True)).alias("done"),
            ),
            count_if(~col("done")).alias("pending"),
        )
        resolved.append(state.where("done"))
        pending = state.where("not done")
        # An acyclic chain has nodes at every distance from its root, so each iteration resolves
        # some. If none were resolved, all remaining chains lead to cycles.
        if metrics.pending == pending_count:
            break
        pending_count = metrics.pending
    return reduce(DataFrame.union, resolved, pending).select(
        "node",
        when(col("done"), col("target")).alias("root"),
        when(col("done"), col("hops")).alias("hops"),
    )


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct edges, directed from larger to smaller node, and their count; drop loops."""
    endpoints = greatest("node", "target").alias("node"), least("node", "target").alias(
        "target"
    )
    return materialize_with_count(
        edges.where(col("node") != col("target")).select(*endpoints).distinct()
    )


def _replace_with_roots(
    rows: DataFrame, max_rows: int, forest: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots in ``forest``."""
    result = rows
    for column in columns:
        roots = forest.select(col("node").alias(column), col("root").alias("_root"))
        profile = KeyProfile.of(rows, [column], max_rows)
        result = lookup_join(result, roots, [column], "left", profile)
        result = result.withColumn(column, coalesce("_root", column)).select(
            *rows.columns
        )
    return result
