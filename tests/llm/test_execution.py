"""Execution tests for the corpus operators: shuffles in their query plans and fault tolerance."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwatch.llm import queries
from shelfwatch.llm.__main__ import main
from shelfwatch.llm.documents import repartition_for_parallelism
from shelfwatch.llm.lines import drop_repeated_lines
from shelfwatch.llm.mixing import Mixture, mix_documents
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.simhash import drop_near_duplicates
from shelfwatch.storage.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.test_execution import losing_shuffle_output


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_near_duplicates])
def test_deduplication_shuffles_text_once(odd_docs, capsys, operator):
    shuffles = re.findall(
        r"\) Exchange\nInput.*", get_query_plan(operator(odd_docs), capsys)
    )
    # Full rows are shuffled either directly or in the buffer of the aggregate that selects one.
    assert sum(bool(re.search("row#|valueWith", shuffle)) for shuffle in shuffles) == 1


def test_mixing_filters_without_hash_shuffle_or_python_udf(odd_docs, capsys):
    plan = get_query_plan(mix_documents(odd_docs, Mixture(budget_share=0.5)), capsys)
    assert not re.search("hashpartitioning|Python|Arrow", plan)


def test_repartitions_only_tables_with_too_few_row_groups(spark, odd_docs, no_docs):
    single_file_df = materialize(odd_docs.coalesce(1))
    assert (
        repartition_for_parallelism(single_file_df).collect()
        == single_file_df.collect()
    )
    num_partitions = (
        repartition_for_parallelism(single_file_df)
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions == spark.sparkContext.defaultParallelism
    assert (
        repartition_for_parallelism(odd_docs) is odd_docs
        and repartition_for_parallelism(no_docs).isEmpty()
    )


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_dir, odd_docs, at_scale
):
    def collect_results():
        return [
            collect_rows(queries.quality_rules(spark, odd_dir)),
            collect_rows(queries.line_dedup(spark, odd_dir)),
            collect_rows(pack_documents(odd_docs, order=["doc_id"]).drop("ids")),
        ]

    baseline = collect_results()
    with losing_shuffle_output(spark) as restarted:
        for rows, expected in zip(collect_results(), baseline):
            assert_same_rows(rows, expected)
    assert restarted


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    main(["token_counts", "--data", odd_dir, "--output", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == len(EDGE_CASE_ROWS)
