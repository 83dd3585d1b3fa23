"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on DataFrames.

Each byte is decomposed into eight binary decisions. Each decision has a tree of contexts of zero,
one, two or more preceding bytes. Every node predicts the next bit from its counts with the
Krichevsky-Trofimov (KT) estimator, and weights that estimate against its children's by their
likelihood on the training text. This mixes all context depths instead of selecting one.

The weights depend only on the counts, not on the order of the text, so the tree is built with one
aggregation per depth bottom-up and one join per depth top-down. A node has at most 256 children,
so none of these steps is skewed, and the tree never has to fit on a single machine.

A *gram* is a long with the current byte in its low 8 bits and the preceding bytes in the higher
bits. A *node* has the same layout, with the byte replaced by a leading 1 and the bits seen so far.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log2, sequence, when

from shelfwatch.llm import texts as T
from shelfwatch.storage.scratch import keeps_only_result, materialize

MAX_DEPTH = 6

# Sentinel byte that never occurs in UTF-8. Pads the initial context and marks the end of a text.
EDGE_BYTE = 0xFF


def split_grams(depth: int, texts: pa.Array) -> T.Terms:
    """Return a gram with ``depth`` bytes of context for each byte and each end-of-text marker."""
    data, bounds = T.flatten_bytes(texts)
    grams = np.insert(data, bounds[1:], EDGE_BYTE)
    bounds = bounds + np.arange(len(bounds))
    shifted = grams
    packed = np.zeros((len(grams), 8), np.uint8)
    for lag in range(depth + 1):
        packed[:, lag] = shifted
        shifted = np.roll(shifted, 1)
        shifted[bounds[:-1]] = EDGE_BYTE
    return T.Terms(pa.array(packed.view("<i8").ravel()), bounds)


@keeps_only_result
def code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Return each ``term`` in ``grams`` with its ``frequency`` and code length in bits (``weight``).

    The tree is fitted on the ``training`` counts. Grams unseen in training still get a code length.
    """
    grams = materialize(grams)
    decisions = grams.withColumn("later", explode(sequence(lit(7), lit(0)))).selectExpr(
        "*",
        "(term & -256) | shiftright(term & 255 | 256, later + 1) as node",
        "bit_get(term, later) = 1 as is_one",
    )
    nodes = _mix_path_probabilities(_compute_node_weights(decisions, depth))
    probability = when(col("is_one"), col("one_chance")).otherwise(col("zero_chance"))
    return (
        decisions.join(nodes, "node")
        .groupBy("term", "frequency")
        .agg(F.sum(-log2(probability)).alias("weight"))
    )


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first, with their bit counts and mixture weights.

    The ``trust`` column is the weight of a node's own estimate, as opposed to its children's.
    """
    ones = when(col("is_one"), col("training")).otherwise(0)
    log_estimate = _log_kt("zeros", "ones")
    leaves = decisions.groupBy("node").agg(
        F.sum(col("training") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialize(leaves).withColumns(
            {"log_weighted": log_estimate, "trust": lit(1.0)}
        )
    ]
    for child_depth in range(depth, 0, -1):
        parent_totals = (
            levels[-1]
            .groupBy(_parent_context(child_depth).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("log_children"),
            )
        )
        weighted_nodes = parent_totals.withColumn("log_own", log_estimate).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(log_own, log_children) + ln((1 + exp(-abs(log_own - log_children))) / 2)"
            " as log_weighted",
            "1 / (1 + exp(log_children - log_own)) as trust",
        )
        levels.append(materialize(weighted_nodes))
    return levels[::-1]


def _mix_path_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's probabilities of a 0 and a 1 bit, mixed along its path from the root."""
    initial_values = {
        "zero_chance": lit(0.0),
        "one_chance": lit(0.0),
        "unspent": lit(1.0),
    }
    scale = col("unspent") * col("trust") / (col("zeros") + col("ones") + 1)
    mixed = None
    for depth, nodes in enumerate(levels):
        if depth:
            parents = mixed.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", _parent_context(depth)).join(
                parents, "parent"
            )
        mixed = nodes.withColumns({} if depth else initial_values).select(
            "node",
            (col("zero_chance") + scale * (col("zeros") + 0.5)).alias("zero_chance"),
            (col("one_chance") + scale * (col("ones") + 0.5)).alias("one_chance"),
            (col("unspent") * (1 - col("trust"))).alias("unspent"),
        )
    return mixed


def _parent_context(depth: int) -> Column:
    """Return the parent of a node at ``depth`` by dropping its oldest context byte."""
    return col("node").bitwiseAND((1 << 8 * depth) - 1)


def _log_kt(zeros: str, ones: str) -> Column:
    """Return the KT log probability of a sequence with the given bit counts."""
    terms = (
        _log_gamma(x)
        for x in (f"{zeros} + 0.5d", f"{ones} + 0.5d", f"{zeros} + {ones} + 1d")
    )
    return expr("{} + {} - {} - ln(pi())".format(*terms))


def _log_gamma(x: str) -> str:
    """Build SQL for log-gamma using Stirling's series at ``x + 8``, where it is accurate to 1e-9."""
    z = f"({x} + 8)"
    rising_factorial = " * ".join(f"({x} + {i})" for i in range(8))
    series = f"(1d / 12 - (1d / 360 - 1d / 1260 / ({z} * {z})) / ({z} * {z})) / {z}"
    return f"(({z} - 0.5d) * ln{z} - {z} + {math.log(math.tau) / 2}d + {series} - ln({rising_factorial}))"
