from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import quality, queries
from shelfwatch.llm.quality import assess_quality, drop_low_quality, assess_hosts
from shelfwatch.llm.sql import QUALITY_MEASURES_SQL
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read, split_words


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def host(name, num_passing, num_failing):
    texts = [
        generate_text(f"{name}{i}", 25 if i < num_passing else 5)
        for i in range(num_passing + num_failing)
    ]
    return [(doc_id, text, "en", name) for doc_id, text in enumerate(texts)]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "é|", " ", "\n"])).map("".join)
    )
)
def test_metrics_do_not_cross_document_boundaries(texts):
    texts = [*texts, "a " * 9, "a " * 7, *texts]
    metrics = quality._compute_metrics(pa.array(texts)).to_pylist()
    assert [tuple(row.values())[:5] for row in metrics] == list(
        map(plain_measures, texts)
    )


def test_edge_case_metrics_match_reference(spark, odd_dir):
    result = queries.quality_rules(spark, odd_dir)
    expected = [
        (doc_id, *plain_measures(text)) for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(result.select(result.columns[:6]), expected)
    assert result.where(
        "kept is null or base_failed is null or kept and base_failed"
    ).isEmpty()


def test_sample_matches_sql_and_quality_labels(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    assert_matches_sql(
        result.select(result.columns[:7]), sample_dir, QUALITY_MEASURES_SQL
    )
    labelled = (
        result.where("n_words >= 20").toPandas().merge(read(sample_dir, "labels"))
    )
    pass_rates = labelled.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_only_hosts_with_enough_evidence_are_blocked(spark, any_scale):
    rows = [row for i in range(12) for row in host(f"fine{i}", 18, 2)]
    rows += host("farm", 5, 55) + host("unlucky", 1, 2) + host(None, 1, 50)
    rows += host("mirror", 10, 0) + [
        (doc_id, "page not found", "en", "mirror") for doc_id in range(90)
    ]
    docs = documents(spark, rows)

    host_stats = {row.source: row for row in assess_hosts(docs).collect()}
    assert {name for name, stats in host_stats.items() if stats.host_blocked} == {
        "farm"
    }
    assert 0.1 < host_stats["unlucky"].host_failure_rate < 0.55
    assert 0.55 < host_stats["farm"].host_failure_rate < 55 / 60
    retained_counts = Counter(row.source for row in drop_low_quality(docs).collect())
    assert [
        retained_counts[name] for name in ("farm", "unlucky", None, "mirror", "fine0")
    ] == [0, 1, 1, 10, 18]


def test_single_low_quality_host_retains_passing_documents(spark):
    assert drop_low_quality(documents(spark, host("only", 3, 97))).count() == 3


def test_estimates_prior_strength_from_moments():
    variance = 0.2 * 0.8 * (1 / 50 + (49 / 50) / (30 + 1))
    assert quality._estimate_prior_strength(0.2, variance, 1 / 50) == pytest.approx(30)


def test_filtering_preserves_schema(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert filtered_df.count() == assess_quality(odd_docs).where("kept").count() == 10
    assert drop_low_quality(no_docs).isEmpty()
