"""Distributed ridge regression on sets of terms, with weights stored as one row per term.

The normal equations are solved by conjugate gradient with a Jacobi (term frequency) preconditioner.
Training examples are encoded once into sparse blocks of bounded size. In each iteration, a block
receives and returns one value per distinct term, and only a few aggregates are collected to the
driver, so the same method scales to any number of examples and terms.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# Per-term solver state. ``pull`` is the product of the system matrix and ``direction``, and
# ``scale`` is the matrix diagonal, used as the preconditioner.
_STATE_COLUMNS = ("weight", "residual", "direction", "pull", "scale")

# Approximate limit on the term occurrences that one task holds at a time.
_TERM_OCCURRENCES_PER_BLOCK = 2_000_000


@keeps_only_result
def fit_term_weights(
    examples: DataFrame, penalty: float, tolerance: float = 0.01
) -> DataFrame:
    """Fit a ``weight`` per ``term`` so the sum over an example's ``terms`` predicts its ``target``.

    Each example must have a unique ``key`` and distinct terms. The loss is the squared error plus
    ``penalty`` times the squared weights. Training stops once an iteration's relative loss
    reduction is at most ``tolerance``.
    """
    examples, input_metrics = materialize_with_metrics(
        examples.where(size("terms") > 0).select("key", "terms", "target"),
        coalesce(F.sum(size("terms")), lit(0)).alias("uses"),
        F.sum(col("target") ** 2).alias("loss"),
    )
    occurrences = examples.select("target", explode("terms").alias("term"))
    term_type = dict(occurrences.dtypes)["term"]
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    block_count = max(
        parallelism, math.ceil(input_metrics.uses / _TERM_OCCURRENCES_PER_BLOCK)
    )
    blocks = materialize(
        examples.select(pmod(xxhash64("key"), block_count).alias("block"), "terms")
        .groupBy("block")
        .applyInArrow(
            _encode_sparse_block,
            f"block long, terms array<{term_type}>, sizes array<int>, slots array<int>",
        )
    )
    block_terms = blocks.select(
        col("block").alias("user"), posexplode("terms").alias("slot", "term")
    )
    profile = KeyProfile.of(block_terms, ["term"], input_metrics.uses)
    weight, residual, direction, matvec, diagonal = map(col, _STATE_COLUMNS)
    state = materialize(
        occurrences.groupBy("term").agg(
            (count("*") + penalty).alias("scale"), F.sum("target").alias("residual")
        )
    ).withColumns({"weight": lit(0.0), "direction": residual / diagonal})

    loss = input_metrics.loss
    while True:
        directions = lookup_join(
            block_terms, state["term", "direction"], ["term"], "inner", profile
        )
        partial_products = (
            blocks.drop("terms")
            .groupBy("block")
            .cogroup(directions.groupBy("user"))
            .applyInArrow(_compute_gram_product, f"term {term_type}, pull double")
        )
        state, metrics = materialize_with_metrics(
            state.withColumn("pull", penalty * direction)
            .unionByName(partial_products, allowMissingColumns=True)
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in _STATE_COLUMNS)),
            F.sum(residual * residual / diagonal).alias("residual"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(matvec * matvec / diagonal).alias("pull"),
        )
        if not metrics.curvature:
            break
        alpha = metrics.residual / metrics.curvature
        # Successive residuals are orthogonal, so the next residual norm needs no extra pass.
        beta = max(alpha * alpha * metrics.pull / metrics.residual - 1, 0.0)
        state = state.select(
            "term",
            "scale",
            (residual - alpha * matvec).alias("residual"),
            (weight + alpha * direction).alias("weight"),
            ((residual - alpha * matvec) / diagonal + beta * direction).alias(
                "direction"
            ),
        )
        loss_reduction = alpha * metrics.residual
        if loss_reduction <= tolerance * loss:
            break
        loss -= loss_reduction
    return state.select("term", "weight")


def _encode_sparse_block(examples: pa.Table) -> pa.Table:
    """Dictionary-encode a block of examples into one row, with its distinct terms in ``terms``.

    ``slots`` holds the examples' concatenated term indices, and ``sizes`` their term counts.
    """
    terms = examples["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode(null_encoding="encode")
    arrays = {
        "terms": encoded.dictionary,
        "sizes": terms.value_lengths(),
        "slots": encoded.indices,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.table({"block": examples["block"][:1], **row})


def _compute_gram_product(block: pa.Table, directions: pa.Table) -> pa.Table:
    """Compute ``X.T @ X @ directions`` for a block's design matrix ``X``, as one row per term."""
    sizes, indices = (block[name][0].values.to_numpy() for name in ("sizes", "slots"))
    direction_indices = directions["slot"].to_numpy()
    direction = np.zeros(indices.max() + 1)
    direction[direction_indices] = directions["direction"].to_numpy()
    row_products = np.add.reduceat(direction[indices], np.cumsum(sizes) - sizes)
    gram_product = np.bincount(indices, np.repeat(row_products, sizes))
    return pa.table(
        {"term": directions["term"], "pull": gram_product[direction_indices]}
    )
