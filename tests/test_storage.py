import io
from pathlib import Path
from types import SimpleNamespace
from zipfile import BadZipFile, ZipFile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from shelfwatch.errors import InputError
from shelfwatch.storage import archives, datasets, scratch
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.published import publish, read_published
from shelfwatch.storage.task_files import create_file
from tests.compare import assert_same_rows


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


UNPARTITIONED_TABLE = Table("plain", "name string, n long")
PARTITIONED_TABLE = Table("divided", "name string, n long", partition_by=("name",))
AGGREGATE_TABLE = Table("totals", "name string, n long", combine=add_up)
SNAPSHOT_TABLE = Table("last", "name string, n long", is_snapshot=True)


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "data set"))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), UNPARTITIONED_TABLE.schema)


def test_new_dataset_is_empty(dataset):
    assert not dataset.exists()
    assert dataset.read(UNPARTITIONED_TABLE).dtypes == [
        ("name", "string"),
        ("n", "bigint"),
    ]
    assert dataset.read(UNPARTITIONED_TABLE).isEmpty()


def test_replace_supersedes_previous_versions(dataset, frame):
    dataset.replace({PARTITIONED_TABLE: frame(("a", 1), ("b", 1))})
    dataset.replace({PARTITIONED_TABLE: frame(("b", 2))})
    assert_same_rows(dataset.read(PARTITIONED_TABLE), [("b", 2)])
    dataset.replace({PARTITIONED_TABLE: frame()})
    assert dataset.read(PARTITIONED_TABLE).isEmpty()
    assert len(dataset.expired(PARTITIONED_TABLE)) == 2


def test_round_trip_preserves_partition_values(dataset, frame):
    rows = [
        (name, 1) for name in ("A & B Dépôt", "a/b=c%20:", "007", " ", "", "..", "_x")
    ]
    dataset.replace({PARTITIONED_TABLE: frame(*rows)})
    assert_same_rows(dataset.read(PARTITIONED_TABLE), rows)


def test_failed_write_leaves_all_tables_unchanged(dataset, frame):
    dataset.replace(
        {UNPARTITIONED_TABLE: frame(("old", 1)), AGGREGATE_TABLE: frame(("old", 1))}
    )
    failing_df = frame(("new", 2)).where(
        assert_true(col("n") < 0, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        dataset.replace(
            {UNPARTITIONED_TABLE: frame(("new", 2)), AGGREGATE_TABLE: failing_df}
        )
    assert_same_rows(dataset.read(UNPARTITIONED_TABLE), [("old", 1)])

    dataset.add(
        {UNPARTITIONED_TABLE: frame(("new", 3)), AGGREGATE_TABLE: frame(("old", 3))}
    )
    assert_same_rows(dataset.read(UNPARTITIONED_TABLE), [("old", 1), ("new", 3)])
    assert_same_rows(dataset.read(AGGREGATE_TABLE), [("old", 4)])


def test_compaction_preserves_data_and_batch_ids(dataset, frame, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_LIVE_VERSIONS", 3)
    for batch_no in range(1, 5):
        df = frame(("a", batch_no))
        dataset.add(
            {AGGREGATE_TABLE: df, UNPARTITIONED_TABLE: df, SNAPSHOT_TABLE: df},
            f"batch_{batch_no}/4",
        )
    assert [
        len(dataset.live_commits(table))
        for table in (AGGREGATE_TABLE, UNPARTITIONED_TABLE, SNAPSHOT_TABLE)
    ] == [2, 4, 1]
    assert dataset.spark.read.parquet(f"{dataset.path}/plain").count() == 4
    assert dataset.has_batch("batch_1/4") and not dataset.has_batch("batch_5/4")
    assert_same_rows(dataset.read(AGGREGATE_TABLE), [("a", 10)])
    assert_same_rows(dataset.read(SNAPSHOT_TABLE), [("a", 4)])
    assert dataset.read(UNPARTITIONED_TABLE).count() == 4


def test_compaction_skips_large_older_versions(dataset, frame, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_LIVE_VERSIONS", 3)
    for name in "abcde":
        dataset.add({AGGREGATE_TABLE: frame((name, 1), ("all", 1))})
    assert [commit.writes for commit in dataset.live_commits(AGGREGATE_TABLE)] == [3, 2]
    assert_same_rows(
        dataset.read(AGGREGATE_TABLE), [("all", 5), *((name, 1) for name in "abcde")]
    )
    all_versions_df = dataset.spark.read.parquet(f"{dataset.path}/totals")
    assert (
        all_versions_df.where("name = 'a'").count() == 2
        and len(dataset.expired(AGGREGATE_TABLE)) == 5
    )


def test_compaction_write_amplification_is_bounded():
    num_batches = 20_000
    version_sizes = []
    rows_rewritten = 0
    for _ in range(num_batches):
        version_sizes.append(1)
        if len(version_sizes) >= datasets.MAX_LIVE_VERSIONS:
            merge_count = datasets.versions_to_merge(version_sizes)
            version_sizes[-merge_count:] = [sum(version_sizes[-merge_count:])]
            rows_rewritten += version_sizes[-1]
    assert rows_rewritten < 6 * num_batches


def test_create_file_is_atomic(tmp_path):
    target = tmp_path / "a b%20.xlsx"
    target.write_bytes(b"old")
    with pytest.raises(ZeroDivisionError), create_file(f"file:{target}") as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"old"

    with create_file(f"file:{target}") as stream:
        stream.write(b"new")
        assert target.read_bytes() == b"old"
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"new"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_deletes_intermediate_tables_but_keeps_input_and_result(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_files = []

    @scratch.keeps_only_result
    def job(rows):
        intermediate_df, count = scratch.materialize_with_count(rows)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.withColumn("count", lit(count))

    assert_same_rows(job(input_df), [(0, 3), (1, 3), (2, 3)])
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )
    assert input_df.count() == 3


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_readers_see_only_latest_successful_publish(spark, frame, tmp_path, table):
    def assert_published_rows(*rows):
        assert_same_rows(spark.read.parquet(output_dir).select("name", "n"), rows)
        assert_same_rows(read_published(spark, table, output_dir), rows)

    output_dir = str(tmp_path / "report")
    publish(frame(("a", 1), ("b", 1)), table, output_dir)
    publish(frame(("b & é", 2)), table, output_dir)
    failing_df = frame(("c", 3)).where(
        assert_true(col("n") < 0, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        publish(failing_df, table, output_dir)
    assert_published_rows(("b & é", 2))
    publish(frame(), table, output_dir)
    assert_published_rows()


def test_publish_rejects_directory_with_unrelated_files(frame, tmp_path):
    (tmp_path / "letter.txt").touch()
    with pytest.raises(InputError, match="other than a published table"):
        publish(frame(), UNPARTITIONED_TABLE, str(tmp_path))


@pytest.mark.parametrize("wide_from", [0, archives._WIDE_FROM])
def test_read_stripe_decompresses_only_its_segments_of_standard_zip(
    monkeypatch, wide_from
):
    monkeypatch.setattr(archives, "_WIDE_FROM", wide_from)
    chunks = [b"<", b"a" * 70_000, b"", b"cc", b"d", b">"]
    buffer = io.BytesIO()
    segments = [archives.Segment.of(chunk, last=chunk == b">") for chunk in chunks]
    archives.write_archive(buffer, [("first", segments), ("second", segments)])
    with ZipFile(buffer) as archive:
        assert archive.read("first") == archive.read("second") == b"".join(chunks)
        entry = archive.getinfo("second")

    # Deliberately corrupt the fifth segment by replacing "d" with "e".
    content = buffer.getvalue()
    replacement = archives.Segment.of(b"e").data
    corrupted = io.BytesIO(content.replace(segments[4].data, replacement))
    assert list(archives.read_stripe(corrupted, entry, 0, 2)) == [
        b"<",
        chunks[1],
        b"cc",
        b">",
    ]
    with pytest.raises(BadZipFile):
        list(archives.read_stripe(corrupted, entry, 1, 2))
