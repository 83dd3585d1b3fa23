import random

from pyspark.sql.functions import lit

from shelfwatch.llm import queries
from shelfwatch.llm.lines import drop_repeated_lines, find_repeated_lines
from shelfwatch.llm.sql import DEDUPLICATED_LINES_SQL
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def reference_deduplicate_lines(texts, window_lines=3):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines) - window_lines + 1):
            indices, window = zip(*non_blank_lines[start : start + window_lines])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(lines), len(removed_indices)


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\n a\n\nb\r\nc\nd\ny\nb\nc\nd", "a\nb", "c\nb\na"]
    rows_by_id = {
        row.doc_id: row
        for row in find_repeated_lines(documents(spark, texts)).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in range(4)] == [
        texts[0],
        "x\ny",
        *texts[2:],
    ]
    assert rows_by_id[1].removed == [(1, 5), (7, 9)] and rows_by_id[0].removed == []


def test_random_lines_with_hot_key_match_reference(spark, any_scale):
    rng = random.Random(0)
    lines = [*"abcdef", "", " a"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(60)]
    texts += [f"{i}\nhot\nhot\npassage" for i in range(40)]
    result = find_repeated_lines(documents(spark, texts).repartition(5))
    assert_same_rows(result.drop("removed"), reference_deduplicate_lines(texts))


def test_custom_window_size_matches_reference(spark):
    texts = ["a\nb\na", "c\nb"]
    result = find_repeated_lines(documents(spark, texts), window_lines=1)
    assert_same_rows(result.drop("removed"), reference_deduplicate_lines(texts, 1))


def test_sample_matches_sql(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir).select("doc_id", "text")
    assert_matches_sql(result, sample_dir, DEDUPLICATED_LINES_SQL)


def test_handles_edge_case_rows(odd_docs, no_docs):
    changed_texts = {11: "same", 2**63 - 1: ""}
    expected = [
        (doc_id, changed_texts.get(doc_id, text))
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(find_repeated_lines(odd_docs).select("doc_id", "text"), expected)

    deduplicated_df = drop_repeated_lines(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected[:-1])
    assert find_repeated_lines(no_docs).isEmpty()


def test_updates_n_chars_when_lines_are_removed(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\nnew", "a\nb\nc\n"])
    deduplicated_df = drop_repeated_lines(docs.withColumn("n_chars", lit(-1)))
    assert_same_rows(
        deduplicated_df.select("text", "n_chars"), [("a\nb\nc", -1), ("new", 3)]
    )
