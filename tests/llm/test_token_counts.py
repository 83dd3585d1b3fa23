import json
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from shelfwatch.llm.token_counts import (
    count_tokens,
    longest_prefix,
    make_prefix_delta_counter,
    tokens_in_prefix,
)
from shelfwatch.llm.tokens import make_text_encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    read,
    encode_token_ids,
    tokenizer,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'.,-7aAsrelvé÷ß日🙂\x00\x1c\x85\xa0 ᠎  　́",
    *("  ", "'ll", "'re", " the", "tion", "====", "<|endoftext|>", "<|endof"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def reference_prefix_counts(text):
    return [len(encode_token_ids(text[:end])) for end in range(1, len(text or "") + 1)]


@cache
def converters():
    tokenizer_json = tokenizer().to_str()
    return make_text_encoder(tokenizer_json), make_prefix_delta_counter(tokenizer_json)


@settings(max_examples=1000)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_and_prefix_counts_match_tokenizer(texts):
    encode, counter = converters()
    batch_ids = encode(pa.array(texts))
    batch_deltas = counter(pa.array(texts))
    for text, ids, deltas in zip(
        texts, batch_ids.to_pylist(), batch_deltas.to_pylist(), strict=True
    ):
        assert np.frombuffer(ids, "<u4").tolist() == encode_token_ids(text)
        assert np.frombuffer(
            deltas, "<i4"
        ).cumsum().tolist() == reference_prefix_counts(text)


def compute_prefix_counts(counter, texts):
    return [
        np.frombuffer(deltas, "<i4").cumsum().tolist()
        for deltas in counter(pa.array(texts)).tolist()
    ]


def test_prefix_counts_for_concatenated_tokens_and_letter_runs():
    rng = random.Random(0)
    tokens = tokenizer().decode_batch(
        [[token_id] for token_id in range(tokenizer().get_vocab_size())]
    )
    suffixes = [token for token in tokens if token.isalpha()]
    texts = [token + rng.choice(suffixes) for token in rng.sample(tokens, 10_000)]
    for alphabet in ("a", "ab", "oO", "aeinrst", "éàßÃÂe"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)
        ]
    assert compute_prefix_counts(converters()[1], texts) == [
        reference_prefix_counts(text) for text in texts
    ]


def test_prefix_counts_when_two_merges_produce_same_token():
    tokenizer_config = json.loads(tokenizer().to_str())
    tokenizer_config["model"]["merges"] = [
        ["e", "r"],
        ["h", "e"],
        ["he", "r"],
        ["h", "er"],
    ]
    custom_tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    text = "herheherer"
    expected = [
        len(custom_tokenizer.encode(text[:end]).ids) for end in range(1, len(text) + 1)
    ]
    assert compute_prefix_counts(
        make_prefix_delta_counter(custom_tokenizer.to_str()), [text]
    ) == [expected]


def test_sample_and_edge_case_counts_match_tokenizer(spark, sample_dir, odd_dir):
    for data_dir, rows in (
        (sample_dir, read(sample_dir).values),
        (odd_dir, EDGE_CASE_ROWS),
    ):
        sizes = [
            (row[0], len((row[1] or "").encode()), len(encode_token_ids(row[1])))
            for row in rows
        ]
        expected = [(*size, size[-1] > 512) for size in sizes]
        assert_same_rows(
            queries.token_counts(spark, data_dir).drop("fitting_chars"), expected
        )


def test_prefix_table_supports_truncation_and_budget_lookups(spark):
    texts = EDGE_CASE_TEXTS[:12] + ["understandabl"]
    budgets = [0, 1, 5]
    prefix_col = col("prefix_tokens")
    counts_df = count_tokens(
        documents(spark, texts), budgets, with_table=True
    ).withColumns(
        {
            "of_six": tokens_in_prefix(prefix_col, lit(6)),
            "for_five": longest_prefix(prefix_col, lit(5)),
        }
    )
    for row in counts_df.collect():
        counts = [0, *reference_prefix_counts(texts[row.doc_id])]
        max_lengths = [
            max(length for length, count in enumerate(counts) if count <= budget)
            for budget in budgets
        ]
        assert (row.prefix_tokens, row.fitting_chars) == (counts[1:], max_lengths)
        assert (row.of_six, row.for_five) == (counts[:7][-1], max_lengths[-1])


def test_handles_empty_input_and_rejects_unsupported_tokenizer(no_docs):
    assert count_tokens(no_docs).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            no_docs, tokenizer_path=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
