from pathlib import Path
from types import SimpleNamespace

import pytest

from marketloom.operators.keys import KeyViolationError
from marketloom.sources.scratch import materialize, new_scratch_dir
from tests.support import many_buckets, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "year int, value string")


def test_staged_version_is_visible_only_after_publish(warehouse, rows):
    warehouse.write("t", rows((1, "old")))
    old_snapshot = warehouse.read("t")
    staged = warehouse.table("t").stage(rows((1, "new")))
    assert collect_tuples(warehouse.read("t")) == [(1, "old")]
    staged.publish("second run")
    assert collect_tuples(warehouse.read("t")) == [(1, "new")]
    assert collect_tuples(old_snapshot) == [(1, "old")]
    assert warehouse.table("t").finished_runs() == {"second run"}


def test_reading_unpublished_table_raises(warehouse, rows):
    warehouse.table("t").stage(rows((1, "a")))
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_second_concurrent_writer_fails_to_publish(warehouse, rows):
    first, second = (warehouse.table("t").stage(rows((1, value))) for value in "ab")
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert collect_tuples(warehouse.read("t")) == [(1, "a")]


def test_check_key_reports_at_most_ten_duplicate_keys(warehouse, rows):
    staged = warehouse.table("t").stage(
        rows(*[(year, value) for year in range(12) for value in "ab"])
    )
    with pytest.raises(KeyViolationError) as exc_info:
        staged.check_key(["year"])
    assert str(exc_info.value).count("'row_count': 2") == 10
    assert not warehouse.table("t").exists


def test_check_key_rejects_null_key(warehouse, rows):
    with pytest.raises(KeyViolationError, match="None"):
        warehouse.table("t").stage(rows((None, "a"))).check_key(["year"])


def test_overwrites_only_specified_partitions_and_preserves_bucket_count(
    spark, warehouse, rows
):
    with many_buckets(spark):
        before = (
            warehouse.table("t", "year")
            .stage(rows((1, "a"), (2, "b"), (3, "c")))
            .publish()
        )
    table = warehouse.table("t", "year")
    affected_partitions, count = table.partitions_of(rows((2, "B"), (3, None)))
    after = table.stage(rows((2, "B")), affected_partitions).publish()
    assert (table.buckets, count, collect_tuples(after)) == (
        64,
        2,
        [(1, "a"), (2, "B")],
    )
    assert collect_tuples(warehouse.table("t").read(affected_partitions)) == [(2, "B")]
    assert collect_tuples(
        spark.read.parquet(*set(before.inputFiles()) & set(after.inputFiles()))
    ) == [(1, "a")]


def test_rows_are_sorted_by_entity_key_within_files(spark, warehouse, rows):
    unsorted_rows = rows(*[(year, value) for value in "abc" for year in range(40)])
    table = warehouse.table("t", "year").stage(unsorted_rows).publish()
    for file in table.inputFiles():
        years = [row.year for row in spark.read.parquet(file).collect()]
        assert years == sorted(years)
    assert table.count() == 120


def test_unpartitioned_table_rejects_partition_access(warehouse, rows):
    warehouse.write("t", rows((1, "a")))
    with pytest.raises(ValueError, match="isn't divided"):
        warehouse.table("t", "year").read(["1"])


def test_partially_published_version_is_skipped(warehouse, rows):
    warehouse.write("t", rows((1, "a")))
    # Simulate an interrupted publish with a truncated version manifest.
    Path(warehouse.root.path, "t/versions/00000002.json").write_text('{"folders": [')
    assert collect_tuples(warehouse.read("t")) == [(1, "a")]
    assert collect_tuples(warehouse.table("t").append(rows((2, "b")))) == [
        (1, "a"),
        (2, "b"),
    ]


def test_rejected_rows_are_written_to_quarantine_table(warehouse, rows):
    staged_valid, staged_rejected = warehouse.table("t").stage_with_rejects(
        rows((1, None), (2, "BAD")), "value", warehouse.table("q")
    )
    assert collect_tuples(staged_valid.publish()) == [(1,)]
    assert collect_tuples(staged_rejected.publish()) == [(2, "BAD")]


def test_append_missing_skips_existing_keys(warehouse, rows):
    warehouse.table("t").append_missing(rows((1, "first")), ["year"])
    table = warehouse.table("t").append_missing(
        rows((1, "again"), (2, "new")), ["year"]
    )
    assert collect_tuples(table) == [(1, "first"), (2, "new")]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((1, "a"))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
