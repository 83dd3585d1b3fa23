"""Build packed training sequences from raw documents using the ``shelfwatch.llm`` operators.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --data DATA --output OUT

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input schema. The
first stage filters out rows with missing or too little text, and duplicates are removed by the end
of the third. Null ids, languages and sources are allowed, and an empty input produces an empty
result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.documents import read_table
from shelfwatch.llm.lines import drop_repeated_lines
from shelfwatch.llm.mixing import mix_documents
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.quality import drop_low_quality
from shelfwatch.llm.recipes import SINGLE_EPOCH_MIXTURE
from shelfwatch.llm.simhash import SimHash, drop_near_duplicates
from shelfwatch.session import build_session
from shelfwatch.storage.scratch import keeps_only_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host whose documents mostly fail."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs, window_lines=3)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target domain, language and source weights."""
    return mix_documents(docs, SINGLE_EPOCH_MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ids."""
    return pack_documents(docs, sequence_length=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(lambda df: stage(spark, df, sf_dir))(docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build packed training sequences from documents."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of pieces"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus", args.local), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
