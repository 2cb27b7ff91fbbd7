"""Tests for versioned tables: writes are atomic and the catalog stays in sync."""

import pytest
from pyspark.sql import DataFrame

from kerbflow.storage import versioned
from kerbflow.storage.catalog import CatalogEntry
from kerbflow.storage.folders import Folder, Versions
from kerbflow.storage.versioned import VersionedTable
from tests.compare import row_multiset
from tests.faults import stopped_at
from tests.rows import make_df, local_path

TABLE_COMMENT = "The operator's \\ own table."


def open_table(lake, partition_by=None):
    entry = CatalogEntry(
        lake.spark, f"{lake.namespace('gold')}.sample", TABLE_COMMENT, partition_by
    )
    return VersionedTable(lake.root / "a folder" / "sample", entry)


def make_days_df(spark, *pairs):
    return make_df(spark, "day int, n int", [{"day": day, "n": n} for day, n in pairs])


def assert_table_rows(table, *expected_rows):
    expected = dict.fromkeys(expected_rows, 1)
    assert row_multiset(table.read()) == expected
    assert (
        row_multiset(table.spark.table(table.entry.name), *table.read().columns)
        == expected
    )


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, lake):
    table = open_table(lake)
    table.replace(make_days_df(spark, (1, 1)))
    snapshot_df = table.read()
    assert_table_rows(table, (1, 1))
    table.replace(make_days_df(spark, (2, 2)))
    assert_table_rows(table, (2, 2))
    table.replace(spark.sql("SELECT 'new' AS a, 1.5d AS b, true AS c"))
    assert_table_rows(table, ("new", 1.5, True))
    assert row_multiset(snapshot_df) == {(1, 1): 1}
    assert spark.catalog.getTable(table.entry.name).description == TABLE_COMMENT


def test_failed_or_rejected_write_is_rolled_back(spark, lake):
    table = open_table(lake)
    table.replace(make_days_df(spark, (1, 1)))
    files_before = set(local_path(table.folder).rglob("*"))

    def reject_write(df):
        raise ValueError(f"{df.count()} rows are too many")

    with pytest.raises(ValueError, match="2 rows"):
        table.replace(make_days_df(spark, (2, 2), (3, 3)), audit=reject_write)
    with stopped_at(Folder, "move_to"):
        table.replace(make_days_df(spark, (2, 2)))
    assert_table_rows(table, (1, 1))
    assert set(local_path(table.folder).rglob("*")) == files_before


def test_merge_rewrites_only_affected_partitions(spark, lake):
    table = open_table(lake, "day")
    table.merge(make_days_df(spark, (1, 1), (2, 2)), DataFrame.unionByName)
    table.merge(make_days_df(spark, (2, 20), (3, 30)), DataFrame.unionByName)
    assert_table_rows(table, (1, 1), (2, 2), (2, 20), (3, 30))
    assert table.manifest().partitions == {"1": 1, "2": 2, "3": 2}


def test_merge_does_not_list_unaffected_partitions_or_drop_table(
    spark, lake, monkeypatch
):
    open_table(lake, "day").replace(
        make_days_df(spark, *((day, 0) for day in range(40)))
    )
    table = open_table(lake, "day")
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    unaffected_path = local_path(table.folder) / "version=1/day=7"
    hidden_path = unaffected_path.rename(unaffected_path.with_name(".day=7"))
    table.merge(make_days_df(spark, (39, 1), (40, 1)), DataFrame.unionByName)
    hidden_path.rename(unaffected_path)
    assert (
        "DROP" not in "".join(statements)
        and "".join(statements).count("PARTITION (") == 2
    )
    assert_table_rows(table, *((day, 0) for day in range(40)), (39, 1), (40, 1))


def test_merge_handles_emptied_partition_and_empty_input(spark, lake):
    table = open_table(lake, "day")
    table.replace(make_days_df(spark, (1, 1), (2, 2)))
    table.merge(make_days_df(spark, (1, 1)), DataFrame.exceptAll)
    table.merge(make_days_df(spark), DataFrame.unionByName)
    assert_table_rows(table, (2, 2))


def test_writer_removes_only_its_own_expired_versions(spark, lake, monkeypatch):
    monkeypatch.setattr(versioned, "RETAINED_STATES", 2)
    open_table(lake, "day").replace(make_days_df(spark, (1, 0)))
    table = open_table(lake, "day")
    table.replace_partitions(make_days_df(spark, (2, 0)))
    for n in range(1, 5):
        table.replace_partitions(make_days_df(spark, (1, n)))
    assert_table_rows(table, (1, 4), (2, 0))
    versions = Versions(table.folder)
    assert versions.numbers() == [1, 2, 5, 6]
    assert table.superseded_folders() == [versions[1].path, versions[5].path]


def test_concurrent_write_conflict_fails_later_commit(spark, lake):
    def write_concurrently(df):
        open_table(lake).replace(make_days_df(spark, (2, 2)))

    with pytest.raises(FileExistsError):
        open_table(lake).replace(make_days_df(spark, (1, 1)), audit=write_concurrently)
    assert_table_rows(open_table(lake), (2, 2))


def test_replace_does_not_drop_existing_managed_table(spark, lake):
    table = open_table(lake)
    spark.range(3).write.saveAsTable(table.entry.name)
    with pytest.raises(ValueError, match="taken"):
        table.replace(make_days_df(spark, (1, 1)))
    assert spark.table(table.entry.name).count() == 3


def test_read_raises_if_table_was_never_built(lake):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        open_table(lake).read()
