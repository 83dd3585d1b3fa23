import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfwatch.llm import queries
from shelfwatch.llm.language import (
    PhraseAutomaton,
    identify_languages,
    train_language_automata,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read


def reference_phrase_starts(text, sample):
    starts, pos = [], 0
    while pos < len(text):
        starts.append(pos)
        pos += 1
        while pos < len(text) and text[starts[-1] : pos + 1] in sample:
            pos += 1
    return starts


@pytest.mark.parametrize("seed", range(6))
def test_vectorized_parse_matches_sequential_greedy_parse(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=200 * seed)) + b"z" * 7 * seed
    # A copy of the sample and a periodic run defeat state speculation in the parallel lanes.
    text = bytes(rng.choices(b"abcd", k=700)) + sample + b"z" * 20_000 + sample
    starts = PhraseAutomaton.of(sample).phrase_starts(np.frombuffer(text, np.uint8))
    assert np.flatnonzero(starts).tolist() == reference_phrase_starts(text, sample)


def test_held_out_accuracy(spark, sample_dir):
    predictions = (
        queries.languages(spark, sample_dir).toPandas().merge(read(sample_dir))
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).groupby(
        held_out.lang
    ).mean().min() > 0.97


def test_handles_non_latin_scripts_ties_and_tiny_samples(spark):
    rows = [
        (0, "the cat sat on the mat and the dog sat on the cat", "en"),
        (1, "кошка сидит на ковре и собака сидит на кошке", "ru"),
        (2, "猫はマットの上に座っています", "ja"),
        (3, "t", "xx"),
        (4, "t", "xy"),
        (5, "the unlabelled", None),
    ]
    automata = train_language_automata(documents(spark, rows))
    texts = [
        "THE DOG, the mat!",
        "Собака на ковре",
        "猫は座っています",
        "t",
        "12 + 3 ²",
        None,
    ]
    predictions = sorted(
        identify_languages(documents(spark, texts), automata).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "ru",
        "ja",
        "xx",
        "und",
        "und",
    ]
    assert (
        predictions[0].score > 0.99
        and predictions[3].score <= 0.5
        and predictions[5].score == 0
    )


def test_sample_byte_budget_is_split_across_languages(spark):
    docs = documents(
        spark, [(0, generate_text(0, 5000), "en"), (1, generate_text(1, 5000), "de")]
    )
    automata = train_language_automata(docs, sample_bytes=2000)
    assert [automaton.bits_per_phrase for automaton in automata.values()] == [
        np.log2(1000 + 256)
    ] * 2


def test_handles_edge_case_rows(odd_docs):
    automata = train_language_automata(odd_docs)
    assert sorted(automata) == ["", "de", "en"]
    result = identify_languages(odd_docs, automata).select(
        "doc_id", col("lang_pred") != "und"
    )
    assert_same_rows(
        result,
        [(row[0], any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS],
    )


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    automata = train_language_automata(no_docs)
    predictions = identify_languages(documents(spark, ["text"]), automata)
    assert_same_rows(predictions, [(0, "und", 0.0, None)])
    assert (
        identify_languages(no_docs, {"en": PhraseAutomaton.of(b"text")}).collect() == []
    )
