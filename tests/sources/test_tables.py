from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.operators.checks import (
    IntegrityError,
    find_duplicate_keys,
    require_no_violations,
)
from tallyhouse.operators.incremental import AffectedKeys, make_row_level_transform
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.sources.warehouse import StaleTableError
from tests.rows import create_df, values

SCHEMA = "key string, n int"


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SCHEMA, records).coalesce(1)


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.folder.path)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create(SCHEMA).read().dtypes == [("key", "string"), ("n", "int")]


def test_readers_have_snapshot_isolation(table, rows):
    snapshot_df = table.append(rows(("a", 1))).read()
    table.overwrite(rows(("b", 2)))
    assert values(snapshot_df) == [("a", 1)]
    assert values(reopen_table(table).read()) == [("b", 2)]


def test_batch_append_is_idempotent_across_restarts(table, rows):
    table.append(rows(("a", 1)), {"source": 0})
    reopen_table(table).append(rows(("a", 1)), {"source": 0}).append(
        rows(("b", 2)), {"source": 1}
    )
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_new_columns_are_null_in_older_rows(table, rows):
    table.append(rows(("a", 1))).append(rows(("b", 2)).withColumn("extra", lit("x")))
    assert values(reopen_table(table).read()) == [("a", 1, None), ("b", 2, "x")]


def test_failed_writes_and_checks_commit_nothing(table, rows):
    def require_unique(written_df):
        require_no_violations({"repeats": find_duplicate_keys(written_df, "key")})

    table.append(rows(("a", 1)))
    with pytest.raises(IntegrityError, match="repeats: 1"):
        table.overwrite(rows(("b", 2), ("b", 3)), check=require_unique)
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("n", raise_error("key").cast("int")))
    assert values(reopen_table(table).read()) == [("a", 1)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table"), Layout("length(key)"))
    version = table.append(rows(("a", 1), ("b", 2), (None, 3), ("zz", 0))).version
    unaffected_files = table.read([2]).inputFiles()
    affected_keys = AffectedKeys(rows(("a", 0), (None, 0)).select("key"))
    reopen_table(table).replace(*affected_keys.upsert(table, rows(("a", 9), ("c", 4))))

    assert values(table.read()) == [("a", 9), ("b", 2), ("c", 4), ("zz", 0)]
    assert (
        table.partitions == [1, 2] and table.read([2]).inputFiles() == unaffected_files
    )
    changes = table.changes_since(version)
    assert values(changes.added) == [("a", 9), ("b", 2), ("c", 4)]
    assert values(changes.removed) == [(None, 3), ("a", 1), ("b", 2)]


def test_append_preserves_partition_column_position_and_table_description(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), Layout("n"), "Some numbers").append(
        rows(("a", -1))
    )
    reopened = reopen_table(table).append(rows(("b", 2)).withColumn("extra", lit("x")))
    assert values(reopened.read()) == [("a", -1, None), ("b", 2, "x")]
    assert (reopened.partitions, reopened.description) == ([-1, 2], "Some numbers")


def test_table_open_cost_is_independent_of_version_count(table, monkeypatch):
    table.create(SCHEMA)
    for batch_id in range(30):
        table.record({"source": batch_id})
    exists_calls, original = [], Folder.exists
    monkeypatch.setattr(
        Folder, "exists", lambda *args: exists_calls.append(args) or original(*args)
    )
    assert reopen_table(table).version == 31
    assert len(exists_calls) == 2
    table.folder.write_text("_published/latest", "")
    assert reopen_table(table).version == 31


def test_downstream_table_catches_up_over_multiple_commits(warehouse, table, rows):
    transform = make_row_level_transform(
        "key", lambda df: df.withColumn("n", 2 * col("n"))
    )
    table.append(rows(("a", 1), ("b", 2)))
    transform.refresh(warehouse, "doubled", [table.name])
    table.replace(table.partitions, table.read(), is_upkeep=True).purge()
    table.append(rows(("c", 3), ("d", 4)))
    table.replace(
        *AffectedKeys(rows(("a", 0), ("c", 0)).select("key")).upsert(
            table, rows(("a", 5))
        )
    )

    downstream_table = transform.refresh(warehouse, "doubled", [table.name])
    assert values(downstream_table.read()) == [("a", 10), ("b", 4), ("d", 8)]
    version = downstream_table.version
    assert transform.refresh(warehouse, "doubled", [table.name]).version == version


def test_purge_deletes_current_run_files_and_only_reports_older_files(
    table, rows, tmp_path
):
    table.append(rows(("earlier run", 1)))
    reopened = (
        reopen_table(table)
        .overwrite(rows(("this run", 2)))
        .overwrite(rows(("live", 3)))
    )
    (retained_path,) = reopened.purge()
    assert Path(urlparse(retained_path).path).exists()
    on_disk_df = table.spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet")))
    assert values(on_disk_df, "key") == ["earlier run", "live"]


def test_purge_requires_up_to_date_downstream_tables(warehouse, table, rows):
    transform = make_row_level_transform("key", lambda df: df)
    transform.refresh(warehouse, "copy", [table.append(rows(("a", 1))).name])
    table.overwrite(rows(("b", 2)))
    with pytest.raises(StaleTableError, match="copy"):
        warehouse.require_caught_up(table)
    assert values(transform.refresh(warehouse, "copy", [table.name]).read()) == [
        ("b", 2)
    ]
    warehouse.require_caught_up(table)
    assert table.purge() == []


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
