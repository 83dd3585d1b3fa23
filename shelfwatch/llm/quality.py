"""Rule-based document quality filtering and host-level blocking.

The rules catch obviously low-quality pages. A host that serves mostly such pages likely serves
others that the rules miss, so its remaining pages are dropped too. The raw failure rate is noisy
for hosts with few pages, so it is shrunk towards a beta prior fitted to all hosts.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    var_samp,
    xxhash64,
)

from shelfwatch.llm import texts as T
from shelfwatch.llm.documents import row_struct
from shelfwatch.operators.joins import dimension_join, fits_broadcast, size_aggregates
from shelfwatch.storage.scratch import materialize, materialize_with_metrics

# Characters that are common in markup, tables and decoration but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8

# Bounds on the prior strength, as a pseudo-count of documents per host.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1000.0

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents (ratios are integer percentages) and for hosts."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    max_capital_percent: int = 40
    max_host_failure_rate: float = 0.5
    # Margin above the failure threshold required to block a host, in posterior standard deviations.
    host_certainty: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns."""

        def exceeds(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * col(numerator) > percent * col(denominator)

        return {
            "too_short": col("n_words") < self.min_words,
            "repeats_words": exceeds(
                "n_repeat_words", self.max_repeat_word_percent, "n_words"
            ),
            "many_symbols": exceeds(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "repeats_lines": exceeds(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
            "many_capitals": exceeds(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``source``, the ``METRICS`` and quality flags for each input row.

    The output has a flag per rule, the smoothed ``host_failure_rate``, ``host_blocked``, and
    ``kept``, which is true if the document passes every rule and its host is not blocked. A null
    text has no words and so is too short. A null source has no failure rate and is never blocked.
    Duplicate rows get the same result, and identical texts count once per host.
    """
    return _assess(docs, col("doc_id"), rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all input columns."""
    return _assess(docs, row_struct(), rules).where("kept").select("row.*")


def assess_hosts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the distinct text count, per-rule and overall failures, and verdict per ``source``."""
    return _compute_host_verdicts(_apply_rules(docs, col("doc_id"), rules), rules)[0]


def _assess(docs: DataFrame, passthrough_col: Column, rules: QualityRules) -> DataFrame:
    rule_results = materialize(_apply_rules(docs, passthrough_col, rules))
    hosts, can_broadcast = _compute_host_verdicts(rule_results, rules)
    verdicts = hosts.select("source", "host_failure_rate", "host_blocked")
    return (
        dimension_join(
            rule_results.drop("text_hash"), verdicts, ["source"], "left", can_broadcast
        )
        .fillna(False, ["host_blocked"])
        .withColumn("kept", ~col("failed") & ~col("host_blocked"))
    )


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    metrics = T.map_texts(
        lambda: _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    failures = rules.failures()
    return (
        docs.select(
            passthrough_col,
            col("source").cast("string"),
            xxhash64("text").alias("text_hash"),
            metrics.alias("measures"),
        )
        .select("*", "measures.*")
        .drop("measures")
        .withColumns(failures | {"failed": reduce(operator.or_, failures.values())})
    )


def _compute_host_verdicts(
    rule_results: DataFrame, rules: QualityRules
) -> tuple[DataFrame, bool]:
    """Return the per-host verdicts, and whether the table is small enough to broadcast."""
    flags = [*rules.failures(), "failed"]
    counts = (
        rule_results.where(col("source").isNotNull())
        .select("source", "text_hash", *flags)
        .distinct()
        .groupBy("source")
        .agg(
            count("*").alias("n_texts"), *(count_if(flag).alias(flag) for flag in flags)
        )
    )
    raw_rate = col("failed") / col("n_texts")
    hosts, summary = materialize_with_metrics(
        counts,
        *size_aggregates(counts),
        coalesce(avg(raw_rate), lit(0.0)).alias("mean"),
        coalesce(var_samp(raw_rate), lit(0.0)).alias("variance"),
        coalesce(avg(1 / col("n_texts")), lit(1.0)).alias("noise"),
    )
    prior_strength = _estimate_prior_strength(
        summary.mean, summary.variance, summary.noise
    )
    posterior_strength = col("n_texts") + prior_strength
    rate = (col("failed") + summary.mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_certainty * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    # A host must also be worse than average: if all hosts are bad, the host carries no signal.
    is_blocked = lower_bound > max(rules.max_host_failure_rate, summary.mean)
    can_broadcast = fits_broadcast(
        rule_results.sparkSession, summary.row_count, summary.text_bytes
    )
    return (
        hosts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked}),
        can_broadcast,
    )


def _estimate_prior_strength(mean: float, variance: float, noise: float) -> float:
    """Estimate the beta prior's strength (alpha + beta) by the method of moments.

    Raw rates have variance ``mean (1 - mean) (noise + (1 - noise) / (strength + 1))``, where
    ``noise``, the mean reciprocal of host size, accounts for sampling variance.
    """
    if not 0 < mean < 1 or noise >= 1:
        return _MAX_PRIOR_STRENGTH
    dispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    if dispersion <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(max(1 / dispersion - 1, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    data, byte_bounds = T.flatten_bytes(texts)
    words = T.split_words(texts)
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = T.select_terms(raw_lines, has_word)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    return T.struct_array(
        n_words=np.diff(words.bounds),
        word_chars=T.segment_sum(pc.utf8_length(words.values).to_numpy(), words.bounds),
        n_symbols=T.segment_sum(is_symbol[data], byte_bounds),
        n_dup_lines=T.segment_sum(_is_duplicate_term(lines), lines.bounds),
        n_repeat_words=T.segment_sum(_in_repeated_window(words), words.bounds),
        n_lines=np.diff(lines.bounds),
        n_capitals=T.segment_sum((data >= ord("A")) & (data <= ord("Z")), byte_bounds),
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return T.factorize(left << 32 | right)[0]


def _is_duplicate_term(terms: T.Terms) -> np.ndarray:
    """Return a mask of terms that duplicate an earlier term in the same text."""
    codes = _factorize_pairs(terms.owners, T.factorize(terms.values)[0])
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(words: T.Terms) -> np.ndarray:
    """Return a mask of words covered by a word n-gram that repeats within the same text."""
    doc_idx = words.owners
    is_covered = np.zeros(len(doc_idx), bool)
    # Prefix doubling: factorizing pairs of codes doubles the window width, with no hash collisions.
    codes = _factorize_pairs(doc_idx, T.factorize(words.values)[0])
    width = 1
    while width < _WINDOW_WORDS:
        codes = _factorize_pairs(codes[:-width], codes[width:])
        width = 2 * width
    # A window that crosses a text boundary combines codes from both texts, so it is always unique.
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    for offset in range(_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
