import pytest

import corpus_pipeline
from shelfwatch.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    generate_text,
    encode_token_ids,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_produces_expected_output(spark):
    shared_passage = generate_text("shared", 60)
    long_line = generate_text("near", 4000, per_line=4000)
    texts = [
        "too short",
        "buy now " * 30,
        f"{generate_text('a')}\n{shared_passage}",
        f"{shared_passage}\n{generate_text('b')}",
        shared_passage,
        long_line,
        f"{long_line} more",
        *(generate_text(seed) for seed in range(40)),
    ]
    docs, stage_outputs = with_conflicting_columns(documents(spark, texts)), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})

    filtered, line_deduped, near_deduped, mixed = stage_outputs
    assert filtered == dict(enumerate(texts[2:], 2))
    assert line_deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id != 4
    } | {3: generate_text("b")}
    assert near_deduped == {
        doc_id: text for doc_id, text in line_deduped.items() if doc_id != 6
    }
    assert mixed.items() <= near_deduped.items()
    word_counts = [
        sum(len(split_words(text)) for text in output.values())
        for output in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(0.8 * word_counts[1], abs=2000)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    packed_lengths = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert packed_lengths == {
        doc_id: len(encode_token_ids(text)) + 1 for doc_id, text in mixed.items()
    }


def test_cli_packs_most_sample_documents(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--data", sample_dir, "--output", f"{tmp_path}/pieces"])
    pieces = spark.read.parquet(f"{tmp_path}/pieces").drop("ids").toPandas()
    assert 500 < pieces.doc_id.nunique() == (pieces.start == 0).sum() < 750
    assert set(pieces.groupby("sequence_id").length.sum()[:-1]) == {1024}


def test_handles_edge_case_rows_and_empty_input(spark, odd_dir, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
