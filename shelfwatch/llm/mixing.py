"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its share among its children by weight. A
child's shortfall is redistributed to its siblings, and goes to other branches only once all of them
are exhausted. Each leaf then samples documents in seeded random order, epoch by epoch, until it
reaches its quota. Texts are never shuffled: a leaf's sample is defined by a number of full epochs
and a rank cutoff in the next one. Only DataFrame operations are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from shelfwatch.llm.documents import WORD_PATTERN, row_struct
from shelfwatch.operators.joins import dimension_join, fits_broadcast
from shelfwatch.storage.scratch import materialize, materialize_with_metrics

LEVELS = ("domain", "lang", "source")

# The cutoff is narrowed down by the top 8 bits of the rank, then the top 24, then all 64. A task
# therefore sorts at most 65,536 bucket totals per leaf, or one 16-millionth of its documents.
_RANK_SHIFTS = (56, 40, 0)


@dataclass(frozen=True)
class Weights:
    """Sibling weights by name. Unlisted and null names default to ``other``; 0 excludes a node."""

    named: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in (*self.named.values(), self.other)
        ):
            raise ValueError("weights must be finite and not negative")

    def of(self, name: Column) -> Column:
        return _lookup_with_default(name, self.named, self.other).cast("double")


@dataclass(frozen=True)
class Mixture:
    """Mixture config. The budget is ``budget_tokens``, or else ``budget_share`` of the corpus."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain: Weights = Weights()
    lang: Weights = Weights()
    source: Weights = Weights()
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_epochs < 1
            or self.budget_share < 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "a mixture needs an epoch, and a budget that is not negative"
            )


def plan_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the ``LEVELS``, ``available`` tokens and ``quota`` of each leaf.

    Leaves with no tokens or zero weight are omitted. ``tokens`` is a document's size and defaults
    to its word count. Quotas are rounded to whole tokens, and sum to the budget unless all leaves
    are exhausted.
    """
    quotas, _ = _compute_quotas(
        _materialize_token_counts(docs, mixture, tokens), mixture
    )
    return quotas.select("leaf.*", "available", "quota")


def select_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``LEVELS``, ``n_tokens`` and ``epoch`` for each sampled row and epoch.

    Documents are never split: the one that crosses a leaf's quota is included if at least half of
    it fits. A null language or source is its own node. Rows without tokens, such as null texts,
    are never sampled. Rows with the same id and text are sampled together. The result depends on
    the seed, but not on the order or partitioning of the input.
    """
    token_counts = _materialize_token_counts(docs, mixture, tokens)
    return _explode_epochs(token_counts, token_counts, mixture).select(
        "doc_id", "leaf.*", "n_tokens", "epoch"
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the rows sampled by ``select_mixture``, once per epoch, with all input columns."""
    token_counts = _materialize_token_counts(docs, mixture, tokens)
    has_tokens = (
        F.col("text").rlike(WORD_PATTERN) if tokens is None else tokens.cast("long") > 0
    )
    candidates = docs.where(has_tokens).select(
        *_leaf_and_identity_columns(mixture), row_struct()
    )
    return _explode_epochs(candidates, token_counts, mixture).select("row.*")


def _leaf_and_identity_columns(mixture: Mixture) -> list[Column]:
    """Build the ``leaf`` join key (a struct, so that nulls match) and the ``identity`` hash."""
    lang, source = (F.col(name).cast("string").alias(name) for name in LEVELS[1:])
    domain = _lookup_with_default(
        source, mixture.domain_of_source, mixture.other_domain
    ).alias("domain")
    leaf = struct(domain, lang, source)
    return [leaf.alias("leaf"), xxhash64("doc_id", "text").alias("identity")]


def _materialize_token_counts(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    """Materialize a narrow table of token counts, and return the rows that have tokens."""
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = docs.select(
        "doc_id",
        *_leaf_and_identity_columns(mixture),
        tokens.cast("long").alias("n_tokens")
    )
    return materialize(token_counts).where("n_tokens > 0")


def _explode_epochs(
    df: DataFrame, token_counts: DataFrame, mixture: Mixture
) -> DataFrame:
    """Emit each row of ``df`` once for every ``epoch`` in which it is sampled."""
    quotas, can_broadcast = _compute_quotas(token_counts, mixture)
    cutoffs = _compute_cutoffs(token_counts, quotas, can_broadcast, mixture)
    rank, cutoff = _rank(mixture), F.col("cut")
    in_last_epoch = (rank < cutoff) | ((rank == cutoff) & F.col("cut_is_taken"))
    repeat_count = (F.col("epochs") + in_last_epoch.cast("int")).alias("readings")
    return (
        dimension_join(df, cutoffs, ["leaf"], "inner", can_broadcast)
        .select(*df.columns, repeat_count)
        .where("readings > 0")
        .withColumn("epoch", explode(sequence(lit(0), F.col("readings") - 1)))
    )


def _compute_quotas(
    token_counts: DataFrame, mixture: Mixture
) -> tuple[DataFrame, bool]:
    """Return the per-leaf quotas, and whether the table is small enough to broadcast."""
    level_cols = [F.col("leaf")[level] for level in LEVELS]
    leaves, totals = materialize_with_metrics(
        token_counts.groupBy("leaf").agg(F.sum("n_tokens").alias("available")),
        count("*").alias("leaves"),
        coalesce(F.sum(octet_length(concat_ws("", *level_cols))), lit(0)).alias(
            "text_bytes"
        ),
        coalesce(F.sum("available"), lit(0)).alias("tokens"),
    )
    can_broadcast = fits_broadcast(
        token_counts.sparkSession, totals.leaves, totals.text_bytes
    )
    weights = [
        getattr(mixture, level).of(col) for level, col in zip(LEVELS, level_cols)
    ]
    leaves = leaves.where(least(*weights) > 0)

    def path_prefix(depth: int) -> Column:
        return F.slice(array(*level_cols), 1, depth)

    budget = mixture.budget_tokens
    budget = lit(
        float(mixture.budget_share * totals.tokens if budget is None else budget)
    )
    parents = None
    for depth, weight in enumerate(weights, 1):
        nodes = leaves.groupBy(
            path_prefix(depth - 1).alias("parent"),
            path_prefix(depth).alias("path"),
            weight.alias("weight"),
        ).agg(F.sum("available").alias("available"))
        if parents is None:
            nodes = nodes.withColumn("budget", budget)
        else:
            nodes = dimension_join(nodes, parents, ["parent"], "inner", can_broadcast)
        nodes = materialize(_allocate_budget(nodes, mixture.max_epochs, can_broadcast))
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("share").alias("budget")
        )
    leaf = struct(*(F.col("path")[i].alias(level) for i, level in enumerate(LEVELS)))
    quota = F.round("share").cast("long")
    return (
        nodes.select(leaf.alias("leaf"), "available", quota.alias("quota")),
        can_broadcast,
    )


def _allocate_budget(
    nodes: DataFrame, max_epochs: int, can_broadcast: bool
) -> DataFrame:
    """Allocate each node a weighted ``share`` of its parent's ``budget``, capped at its capacity.

    This is water-filling: siblings are exhausted in order of capacity per unit weight. Assuming any
    prefix of that order is exhausted gives a lower bound on the rate (tokens per unit weight) for
    the rest, so the correct rate is the maximum over all prefixes.
    """
    capacity = F.col("available") * max_epochs
    breakpoints = nodes.groupBy(
        "parent", "budget", (capacity / F.col("weight")).alias("dry_at")
    ).agg(F.sum(capacity).alias("capacity"), F.sum("weight").alias("weight"))
    sibling_window = Window.partitionBy("parent")
    exhausted_capacity = F.sum("capacity").over(
        sibling_window.orderBy("dry_at")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(sibling_window.orderBy(desc("dry_at")))
    rates = (
        breakpoints.select(
            "parent",
            ((F.col("budget") - exhausted_capacity) / remaining_weight).alias("rate"),
        )
        .groupBy("parent")
        .agg(F.max("rate").alias("rate"))
    )
    share = least(capacity.cast("double"), F.col("rate") * F.col("weight"))
    return dimension_join(nodes, rates, ["parent"], "inner", can_broadcast).withColumn(
        "share", share
    )


def _compute_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, can_broadcast: bool, mixture: Mixture
) -> DataFrame:
    """Return each leaf's full ``epochs`` and the next epoch's rank ``cut`` that fills its quota."""
    cutoffs = quotas.select(
        "leaf",
        expr("quota div available").cast("int").alias("epochs"),
        (F.col("quota") % F.col("available")).alias("wanted"),
    )
    rank = _rank(mixture)
    in_cutoff_bucket = lit(True)
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("cut")
    ) - F.col("tokens")
    for shift in _RANK_SHIFTS:
        cutoffs = materialize(
            dimension_join(token_counts, cutoffs, ["leaf"], "inner", can_broadcast)
            .where(in_cutoff_bucket)
            .groupBy("leaf", "epochs", "wanted", shiftright(rank, shift).alias("cut"))
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .where("0 <= wanted and wanted < tokens")
        )
        in_cutoff_bucket = shiftright(rank, shift) == F.col("cut")
    include_cutoff = 2 * F.col("wanted") >= F.col("tokens")
    return cutoffs.select("leaf", "epochs", "cut", include_cutoff.alias("cut_is_taken"))


def _rank(mixture: Mixture) -> Column:
    """Return a document's seeded random sort key for its leaf's final, partial epoch."""
    return xxhash64(lit(mixture.seed).cast("long"), "epochs", "identity")


def _lookup_with_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(value) for entry in mapping.items() for value in entry))
    return coalesce(try_element_at(map_col, key), lit(default))
