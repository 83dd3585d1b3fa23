import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    is_held_out,
    generate_text,
    read,
    with_conflicting_columns,
)

# Synthetic insults used only for testing.
INSULTS = ["snorgwurst", "vuzztwyrx", "quyztrox"]
TO_GREEK = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def get_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in sorted(score_toxicity(documents(spark, texts), model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(i) + f" {INSULTS[i % 3]}" * (i < 45) for i in range(200)]
    labels_df = labels(spark, [(doc_id, int(doc_id < 45)) for doc_id in range(200)])
    return train_toxicity(
        documents(spark, texts), labels_df, TrainingConfig(sample_per_class=120)
    )


def test_detects_unseen_misspellings_via_shared_ngrams(spark, model):
    suffixes = [
        "Snorgwurst!",
        "snorgwursts",
        "snoorgwurst",
        "vuzztw1rx vuztwyrx",
        "",
        "harmless",
    ]
    scores = get_toxicity_scores(
        spark, model, [f"{generate_text('new', 30)} {suffix}" for suffix in suffixes]
    )
    assert min(scores[:4]) > 0.7 and max(scores[4:]) < 0.3


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 100_000)
    clean_score, toxic_score, null_score = get_toxicity_scores(
        spark, model, [long_text, long_text + " quyztrox" * 3000, None]
    )
    assert clean_score < 0.3 and toxic_score > 0.7 and null_score < 0.3


def test_learns_rare_insult_among_many_frequent_ones(spark):
    frequent_insults = generate_text("insults", 12_000)
    toxic_texts = [
        frequent_insults + " quyztrox" * 400 * (i < 25) + f" {i}" for i in range(60)
    ]
    clean_texts = [
        generate_text(seed, 12_000).translate(TO_GREEK) for seed in range(60)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id < 60)) for doc_id in range(120)])
    model = train_toxicity(
        documents(spark, toxic_texts + clean_texts), labels_df, TrainingConfig(steps=20)
    )
    assert len(model.buckets) > 50_000
    rare_insult_score, clean_score = get_toxicity_scores(
        spark, model, ["quyztrox", clean_texts[0]]
    )
    assert rare_insult_score > 0.7 and clean_score < 0.3


def test_held_out_accuracy(spark, large_sample_dir):
    predictions = queries.toxicity(spark, large_sample_dir).toPandas()
    assert (
        predictions.held_out
        == [is_held_out(doc_id, 3) for doc_id in predictions.doc_id]
    ).all()
    assert (predictions.predicted == (predictions.score >= 0.7)).all() and len(
        predictions
    ) == 10_000
    held_out = predictions[predictions.held_out].merge(read(large_sample_dir, "labels"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, "quyztrox" if doc_id % 2 else generate_text(doc_id))
        for doc_id in range(60)
        if is_held_out(doc_id, 3)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {row.score for row in queries.toxicity(spark, str(tmp_path)).collect()} == {
        0.5
    }


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (None, 1),
        (0, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (6, 1),
        (13, 0),
        (22, 0),
        (99, 1),
    ]
    predictions = score_toxicity(
        odd_docs, train_toxicity(odd_docs, labels(spark, label_rows))
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_handles_single_class_and_empty_input(spark, no_docs):
    single_class_model = train_toxicity(
        documents(spark, ["fine"]), labels(spark, [(0, 0)])
    )
    assert max(get_toxicity_scores(spark, single_class_model, ["fine", "other"])) < 0.3
    assert (
        score_toxicity(no_docs, train_toxicity(no_docs, labels(spark, []))).collect()
        == []
    )
