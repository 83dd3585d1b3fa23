import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, crc32, lit

from shelfwatch.llm import queries
from shelfwatch.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    is_held_out,
    lower_ascii,
    read,
    split_words,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix in the byte, preceding bytes, bit) for a text and its end marker."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((bits[:i], data[pos - depth : pos], bits[i]) for i in range(8))


def weighted_chance(seen):
    """Return the context tree weighting probability of (context, bit) pairs by direct recursion."""
    kt_probability, counts = 1.0, Counter()
    for _, bit in seen:
        kt_probability *= (counts[bit] + 0.5) / (counts.total() + 1)
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return kt_probability
    children = (
        [(context[:-1], bit) for context, bit in seen if context[-1] == last_byte]
        for last_byte in {context[-1] for context, _ in seen}
    )
    return (kt_probability + math.prod(map(weighted_chance, children))) / 2


def reference_score(text, train_texts, depth):
    observations = [
        obs
        for train_text in train_texts
        for obs in iter_bit_contexts(train_text, depth)
    ]
    score = 0
    for prefix, context, bit in iter_bit_contexts(text, depth):
        seen = [
            (obs_context, obs_bit)
            for obs_prefix, obs_context, obs_bit in observations
            if obs_prefix == prefix
        ]
        score += math.log10(
            weighted_chance([*seen, (context, bit)]) / weighted_chance(seen)
        )
    return score


def reference_unigram_scores(rows):
    tokenized_docs = [
        (row[0], [*split_words(lower_ascii(row[1])), None]) for row in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id, 5)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        probabilities = (
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id, 5), len(tokens), num_known, total, sum(
            map(math.log10, probabilities)
        )


@pytest.mark.parametrize(("depth", "broadcast_terms"), [(0, 0), (3, 12), (6, 1000)])
def test_scores_match_reference_for_any_broadcast_limit(spark, depth, broadcast_terms):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices(["ab", "Abc", "é", " ", "ca "], k=15)) for _ in range(6)
    ]
    texts += ["unseen 日", "", None]
    scored = score_documents(
        documents(spark, texts), col("doc_id") < 4, depth, broadcast_terms
    )
    expected = [reference_score(text, texts[:4], depth) for text in texts]
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=1e-7
    )


def test_edge_case_base_scores_match_reference_on_join_path(odd_docs):
    is_training = coalesce(crc32(col("doc_id").cast("string")) % 5 != 1, lit(True))
    rows = score_documents(odd_docs, is_training, depth=1, broadcast_terms=50).collect()
    assert_same_rows(
        [row[:6] for row in rows], reference_unigram_scores(EDGE_CASE_ROWS)
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_high_quality_held_out_text_has_lower_bits_per_byte(spark, sample_dir):
    scored = queries.lm_scores(spark, sample_dir).toPandas()
    base_scores = scored.iloc[:, :6].itertuples(index=False)
    assert_same_rows(base_scores, reference_unigram_scores(read(sample_dir).values))
    held_out = scored[scored.held_out].merge(read(sample_dir, "labels"))
    median_bits_per_byte = held_out.groupby("quality").bits_per_byte.median()
    assert median_bits_per_byte[1] < min(median_bits_per_byte[0], 3)


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    scored = score_documents(documents(spark, ["some text", None]), lit(False), depth=1)
    expected = [(0, 0, 0.0, 8.0)] * 2
    assert_same_rows(
        scored["n_known", "train_tokens", "base_score", "bits_per_byte"], expected
    )
    assert score_documents(no_docs, lit(True), depth=1).collect() == []
