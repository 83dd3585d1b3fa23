"""Count term frequencies in a corpus and sum term weights per document.

The term table grows with the corpus and cannot be broadcast, while joining every occurrence would
shuffle many times the corpus size and skew on common terms. Instead, a bounded number of the most
frequent terms is broadcast and looked up during the scan. Only the remaining occurrences, which are
few and contain no hot keys, are joined. The sums do not depend on the frequency threshold.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from shelfwatch.llm import texts as T
from shelfwatch.storage.scratch import materialize

Splitter = Callable[[pa.Array], T.Terms]

# Number of partial counts a task buffers before merging and flushing them.
_COUNTS_PER_MERGE = 1 << 20

# Terms longer than this count as multiple terms towards the broadcast limit.
_BYTES_PER_TERM = 32


@dataclass(frozen=True)
class TermWeights:
    """A ``split`` function and a materialized ``table`` of ``term``, ``frequency``, ``weight``."""

    split: Splitter
    table: DataFrame


def count_terms(docs: DataFrame, split: Splitter, term_type: str) -> DataFrame:
    """Return each ``term`` with its total ``frequency`` and its count in ``training`` texts."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(counts).group_by("term", use_threads=False)
        sums = groups.aggregate([("frequency", "sum"), ("training", "sum")])
        return sums.select(["term", "frequency_sum", "training_sum"]).to_batches(
            1 << 16
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for is_training in (True, False):
                texts = batch["text"].filter(pc.equal(batch["training"], is_training))
                for rows in T.iter_text_slices(texts):
                    terms, counts = pc.value_counts(split(texts[rows]).values).flatten()
                    columns = [terms, counts, counts.to_numpy() * is_training]
                    buffer.append(pa.table(columns, ["term", "frequency", "training"]))
                    if sum(map(len, buffer)) >= _COUNTS_PER_MERGE:
                        yield from merge_counts(buffer)
                        buffer = []
        if buffer:
            yield from merge_counts(buffer)

    return (
        docs.select(T.clean_text().alias("text"), "training")
        .mapInArrow(
            count_partition, f"term {term_type}, frequency_sum long, training_sum long"
        )
        .groupBy("term")
        .agg(
            F.sum("frequency_sum").alias("frequency"),
            F.sum("training_sum").alias("training"),
        )
    )


def sum_weights(
    docs: DataFrame,
    keep_cols: Sequence[str],
    specs: Mapping[str, TermWeights],
    broadcast_terms: int,
) -> DataFrame:
    """Sum the term weights of each input row in a single scan.

    Returns ``keep_cols`` plus three columns per entry in ``specs``: ``<name>_count`` (number of
    terms), ``<name>_known`` (number of terms with a weight) and ``<name>_sum`` (total weight).
    """
    thresholds = {
        name: _find_frequency_threshold(spec.table, broadcast_terms)
        for name, spec in specs.items()
    }
    frequent = {
        name: spec.table.where(col("frequency") >= thresholds[name])
        .select("term", "weight")
        .toArrow()
        .to_pandas()
        .set_index("term")["weight"]
        for name, spec in specs.items()
    }
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent)
    splitters = {name: spec.split for name, spec in specs.items()}
    schema = ", ".join(
        f"{name}_count long, {name}_known long, {name}_sum double, "
        f"{name}_rare array<{dict(spec.table.dtypes)['term']}>"
        for name, spec in specs.items()
    )
    sums = T.map_texts(
        lambda: partial(_sum_frequent_weights, splitters, frequent_bc.value), schema
    )
    partial_sums = materialize(
        docs.select(*keep_cols, sums.alias("sums")).select(
            *keep_cols, "sums.*", monotonically_increasing_id().alias("row")
        )
    )

    result = partial_sums.drop(*(f"{name}_rare" for name in specs))
    for name, spec in specs.items():
        rare_sums = (
            partial_sums.select("row", explode(f"{name}_rare").alias("term"))
            .join(
                spec.table.where(col("frequency") < thresholds[name]).dropna(), "term"
            )
            .groupBy("row")
            .agg(count("*").alias("known"), F.sum("weight").alias("sum"))
        )
        totals = {
            f"{name}_{metric}": col(f"{name}_{metric}") + coalesce(metric, lit(0))
            for metric in ("known", "sum")
        }
        result = (
            result.join(rare_sums, "row", "left")
            .withColumns(totals)
            .drop("known", "sum")
        )
    return result.drop("row")


def _find_frequency_threshold(table: DataFrame, max_terms: int) -> int:
    """Return the smallest power-of-two frequency threshold met by at most ``max_terms`` terms."""
    term_cost = ceil(octet_length(col("term").cast("string")) / _BYTES_PER_TERM)
    histogram = table.groupBy(length(F.bin("frequency"))).agg(F.sum(term_cost))
    for bit_length, num_terms in sorted(histogram.collect(), reverse=True):
        max_terms -= num_terms
        if max_terms < 0:
            return 1 << bit_length
    return 0


def _sum_frequent_weights(
    splitters: Mapping[str, Splitter],
    frequent: Mapping[str, pd.Series],
    texts: pa.Array,
) -> pa.Array:
    sums = {}
    for name, split in splitters.items():
        terms = split(texts)
        codes, distinct = T.factorize(terms.values)
        indices = frequent[name].index.get_indexer(
            distinct.to_numpy(zero_copy_only=False)
        )
        weights = np.full(len(indices), np.nan)
        weights[indices >= 0] = frequent[name].to_numpy()[indices[indices >= 0]]
        rare_indices = np.flatnonzero((indices < 0)[codes])
        rare_bounds = np.searchsorted(rare_indices, terms.bounds)
        sums |= {
            f"{name}_count": np.diff(terms.bounds),
            f"{name}_known": T.segment_sum(np.isfinite(weights)[codes], terms.bounds),
            f"{name}_sum": T.segment_sum(np.nan_to_num(weights)[codes], terms.bounds),
            f"{name}_rare": pa.ListArray.from_arrays(
                rare_bounds, terms.values.take(rare_indices)
            ),
        }
    return T.struct_array(**sums)
