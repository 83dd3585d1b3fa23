import random
import string

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.tokens import ID_TYPE, make_text_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, encode_token_ids, tokenizer

ALPHABETS = ["a", "ab ", "aeinrst  ", "éàßÿ×eE ", f"{string.punctuation}stdlre19 \n"]


@pytest.fixture(scope="module")
def encode():
    encoder = make_text_encoder(tokenizer().to_str())
    return lambda texts: [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder(pa.array(texts)).to_pylist()
    ]


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_encoder_matches_tokenizer_on_random_texts(encode, alphabet):
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(3000)]
    assert encode(texts) == [encode_token_ids(text) for text in texts]


def test_encoder_matches_tokenizer_on_vocabulary_and_token_pairs(encode):
    tokens = tokenizer().decode_batch(
        [[token_id] for token_id in range(tokenizer().get_vocab_size())]
    )
    suffixes = random.Random(0).sample(tokens, len(tokens))
    texts = tokens + [token + suffix for token, suffix in zip(tokens, suffixes)]
    assert encode(texts) == [encode_token_ids(text) for text in texts]


def test_encoder_matches_tokenizer_on_individual_edge_case_texts(encode):
    for text in EDGE_CASE_TEXTS:
        assert encode([text or ""]) == [encode_token_ids(text)]
