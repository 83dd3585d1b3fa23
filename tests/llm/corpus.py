"""Test data and helpers for the corpus tests. All texts, hosts and insults are synthetic."""

import os
import random
import re
import zlib
from functools import cache

import pandas as pd
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key kept failed n_words measures removed left window first fingerprint leader leaf "
    "identity epoch epochs domain n_tokens score held_out training draw ids place origin _salt"
).split()


def generate_text(seed, num_words=60, per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "\n\n  lead and trail   \x1c\x85 x  \n\n",
    "Größe İstanbul ΣΟΦΟΣ 日本語のテキスト 🙂🙂 é \x00 nul",
    "it's we're they'll 'd ''s don't\n've 12,345.6 a.b,c",
    "a <|endoftext|>\n <|endoftext|><|endoftext|> b<|endof text|>",
    "# * $ % & | < > " * 5,
    "again " * 40,
    "same\nsame\n \nsame\r\nsame",
    "a" * 3000,
    generate_text("long", 20_000),
]

# All edge-case texts, then nulls in each column and a duplicate row, ID and text.
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "host") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(1), "en", "host"),
    (None, generate_text(2), "de", "other"),
    (20, generate_text(3), None, "host"),
    (21, generate_text(4), "en", None),
    (None, None, None, None),
    (22, generate_text(5), "en", "host"),
    (22, generate_text(5), "en", "host"),
    (22, generate_text(6), "en", "host"),
    (-(2**63), generate_text(7), "", ""),
    (2**63 - 1, generate_text(7), "en", "host"),
]


def documents(spark, rows):
    """Build a DataFrame from texts (assigned IDs from 0) or tuples with optional lang and source."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [row + ("en", "host")[len(row) - 2 :] for row in records], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")) | {
        "a.b": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def is_held_out(doc_id, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 1


@cache
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def read(data_dir, table="documents"):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")
