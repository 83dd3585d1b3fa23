"""Document likelihood scoring with language models trained on the corpus itself."""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, when

from shelfwatch.llm import texts as T
from shelfwatch.llm.context_tree import MAX_DEPTH, code_lengths, split_grams
from shelfwatch.llm.term_tables import Splitter, TermWeights, count_terms, sum_weights
from shelfwatch.storage.scratch import materialize_with_metrics


def score_documents(
    docs: DataFrame, training: Column, depth: int = 3, broadcast_terms: int = 500_000
) -> DataFrame:
    """Train on the rows where ``training`` is true, and return scores for every input row.

    ``score`` is the log10 probability of the text and its end marker under context-tree weighting
    with ``depth`` bytes of context. ``bits_per_byte`` is the equivalent code length, counting the
    end marker as one byte. ``base_score`` is a baseline from a word unigram model with add-0.5
    smoothing. It covers ``n_tokens`` (the words plus an end marker), of which ``n_known`` occur
    among the ``train_tokens``. Both models lowercase ASCII and are not updated during scoring.

    A null text is treated as empty, so only its end marker is scored. Duplicate rows are trained on
    and scored once per occurrence. Without training rows every byte costs 8 bits.
    ``broadcast_terms`` limits how much of each model is broadcast and does not affect results.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH} bytes")
    docs = docs.select("doc_id", "text", training.eqNullSafe(True).alias("training"))
    word_splitter = _make_lowercase_splitter(T.split_words)
    gram_splitter = _make_lowercase_splitter(partial(split_grams, depth))

    word_counts, train_stats = materialize_with_metrics(
        count_terms(docs, word_splitter, "string"),
        coalesce(F.sum("training"), lit(0)).alias("words"),
        count_if(col("training") > 0).alias("distinct"),
    )
    n_end_tokens = docs.where("training").count()
    train_tokens = train_stats.words + n_end_tokens
    vocab_size = train_stats.distinct + bool(n_end_tokens)
    # Score every token as out-of-vocabulary, then add a count-based gain for known tokens.
    oov_log_prob = math.log10(0.5 / (train_tokens + 0.5 * (vocab_size + 1)))
    gain = when(col("training") > 0, log10(2 * col("training") + 1))

    models = {
        "word": TermWeights(
            word_splitter, word_counts.select("term", "frequency", gain.alias("weight"))
        ),
        "gram": TermWeights(
            gram_splitter, code_lengths(count_terms(docs, gram_splitter, "long"), depth)
        ),
    }
    n_tokens = col("word_count") + 1
    return sum_weights(docs, ["doc_id", "training"], models, broadcast_terms).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (col("word_known") + min(n_end_tokens, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            n_tokens * oov_log_prob + col("word_sum") + math.log10(2 * n_end_tokens + 1)
        ).alias("base_score"),
        (col("gram_sum") * -math.log10(2)).alias("score"),
        (col("gram_sum") / col("gram_count")).alias("bits_per_byte"),
    )


def _make_lowercase_splitter(split: Splitter) -> Splitter:
    def split_lower(texts: pa.Array) -> T.Terms:
        return split(pc.ascii_lower(texts))

    return split_lower
