from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, when, xxhash64

from shelfwatch.llm import queries
from shelfwatch.llm.documents import read_table
from shelfwatch.llm.mixing import (
    Mixture,
    Weights,
    mix_documents,
    plan_mixture,
    select_mixture,
)
from shelfwatch.llm.recipes import TRAINING_MIXTURE
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words

MIXTURE = Mixture(
    domain_of_source={"shelf": "books"},
    domain=Weights({"web": 3, "books": 1}),
    source=Weights({"spam": 0}),
    budget_tokens=800,
)


@pytest.fixture(scope="module")
def docs(spark):
    doc_counts = {
        ("en", "big"): 60,
        ("en", "tiny"): 2,
        ("de", "big"): 40,
        ("en", "shelf"): 50,
    }
    strata = Counter(doc_counts | {("en", "spam"): 9}).elements()
    return documents(
        spark,
        [(doc_id, "word " * 10, *stratum) for doc_id, stratum in enumerate(strata)],
    )


@pytest.mark.parametrize(
    ("changes", "quotas"),
    [
        # The tiny source's shortfall is reallocated only to its sibling source.
        ({}, (280, 20, 300, 200)),
        # German is exhausted, so its shortfall goes to English web text, not to books.
        ({"budget_tokens": 1200}, (480, 20, 400, 300)),
        # Books get extra quota only once the entire web domain is exhausted.
        ({"budget_tokens": 1480}, (600, 20, 400, 460)),
        ({"budget_tokens": 9999}, (600, 20, 400, 500)),
        ({"max_epochs": 3}, (240, 60, 300, 200)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(docs, changes, quotas):
    strata = [("en", "big"), ("en", "tiny"), ("de", "big"), ("en", "shelf")]
    plan = plan_mixture(docs, replace(MIXTURE, **changes))
    expected = [(*stratum, quota) for stratum, quota in zip(strata, quotas)]
    assert_same_rows(plan.select("lang", "source", "quota"), expected)


def test_sampling_depends_on_seed_not_partitioning(docs, at_scale):
    sampled_ids = collect_rows(select_mixture(docs, MIXTURE).select("doc_id"))
    assert len(sampled_ids) == 80
    assert_same_rows(
        mix_documents(docs.repartition(7), MIXTURE).select("doc_id"), sampled_ids
    )
    reseeded_ids = collect_rows(
        select_mixture(docs, replace(MIXTURE, seed=1)).select("doc_id")
    )
    assert len(reseeded_ids) == 80 and set(reseeded_ids) != set(sampled_ids)


def test_each_stratum_fills_quota_in_seeded_epoch_order(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    doc_hash = xxhash64("doc_id", "text")
    seed = lit(TRAINING_MIXTURE.seed).cast("long")
    ranks = array(*(xxhash64(seed, lit(epoch), doc_hash) for epoch in range(3)))
    rows = docs.withColumn("ranks", ranks).collect()
    plan = plan_mixture(docs, TRAINING_MIXTURE).collect()
    total_tokens = sum(len(split_words(row.text)) for row in rows)
    assert sum(stratum.quota for stratum in plan) == pytest.approx(
        total_tokens, abs=len(plan)
    )
    news_quota = sum(stratum.quota for stratum in plan if stratum.domain == "news")
    assert news_quota / total_tokens == pytest.approx(0.2, abs=1e-3)

    expected = []
    for stratum in plan:
        stratum_rows = [
            doc
            for doc in rows
            if (doc.lang, doc.source) == (stratum.lang, stratum.source)
        ]
        running_total = 0
        for epoch in range(3):
            for row in sorted(stratum_rows, key=lambda doc: doc.ranks[epoch]):
                num_tokens = len(split_words(row.text))
                if running_total + num_tokens / 2 <= stratum.quota:
                    expected.append((row.doc_id, *stratum[:3], num_tokens, epoch))
                running_total += num_tokens
    result = queries.source_mixture(spark, sample_dir)
    assert_same_rows(result, expected)
    assert {row[-1] for row in expected} == {0, 1, 2}


def test_edge_case_rows_with_tokens_are_sampled_exactly_once(odd_docs, no_docs):
    mixed_df = mix_documents(odd_docs, Mixture())
    assert mixed_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        mixed_df.select(mixed_df.columns[:4]),
        [row for row in EDGE_CASE_ROWS if split_words(row[1])],
    )
    assert select_mixture(no_docs, MIXTURE).isEmpty()


def test_accepts_custom_token_count_column(docs):
    sized_df = docs.withColumn("size", when(col("source") == "shelf", 100))
    assert mix_documents(sized_df, MIXTURE, tokens=col("size")).count() == 8


def test_rejects_invalid_config():
    for make_config in (lambda: Weights({"a": -1}), lambda: Mixture(max_epochs=0)):
        with pytest.raises(ValueError):
            make_config()
