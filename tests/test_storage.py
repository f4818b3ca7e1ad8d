"""Tests for atomic writes of tables, versioned folders and reports, and for staging."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    unregister_tables,
    sort_rows,
    collect_sorted_rows,
    session_settings,
)
from wardlens.session import clone_session
from wardlens.sources.dataset import read_input
from wardlens.sources.reports import Report
from wardlens.sources.tables import Table
from wardlens.sources.versions import VersionedFolder
from wardlens.staging import (
    run_concurrently,
    materialize,
    get_staging_root,
    temporary_stages,
)

REPORT = Report(
    "report.csv",
    columns=["value", "id"],
    titles={"value": "amount", "id": "key"},
    order=["id"],
)


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "id", "if(id < 99, id, raise_error('stopped on purpose')) AS value"
    )


def make_valid_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "id AS value")


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_table_replace_is_atomic(spark, warehouse, partition_by):
    table = warehouse.raw("numbers")
    original_files = local_files(table.replace(make_valid_df(spark, 3), partition_by))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.replace(make_failing_df(spark), partition_by)
    assert table.read().count() == 3
    assert collect_sorted_rows(
        table.replace(table.read().filter("id > 1"), partition_by)
    ) == [(2, 2)]
    assert all(file.exists() for file in original_files)
    table_types = [
        entry.tableType
        for entry in spark.catalog.listTables(table.zone)
        if not entry.isTemporary
    ]
    assert sorted(table_types) == ["EXTERNAL", "VIEW"]


def test_partitioned_table_stays_consistent_during_replace(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw("numbers")
    original_sql = spark.sql
    row_counts = []
    table.replace(make_valid_df(spark, 3), "value")

    def sql_spy(statement):
        row_counts.append(table.read().count())
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", sql_spy)
    table.replace(make_valid_df(spark, 5), "value")
    assert row_counts == sorted(row_counts) and set(row_counts) == {3, 5}


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_recovers_unregistered_table_from_files(
    spark, warehouse, tmp_path, partition_by
):
    table = Table(
        spark, warehouse.raw_zone, "numbers", str(tmp_path / "市 o'clock 100%")
    )
    table.recover()
    assert not table.exists()
    table.replace(make_valid_df(spark, 9), partition_by)
    table.replace(
        make_valid_df(spark, 3).union(spark.sql("SELECT 7, NULL")), partition_by
    )
    if partition_by:
        for first_id, value in ((10, 1), (20, 1), (30, 5)):
            table.replace_partition(spark.range(first_id, first_id + 1), "value", value)
        with pytest.raises(PySparkException):
            table.replace_partition(
                make_failing_df(spark).selectExpr("value AS id"), "value", 2
            )
        assert collect_sorted_rows(table.read()) == [
            (0, 0),
            (2, 2),
            (7, None),
            (20, 1),
            (30, 5),
        ]
    expected = table.read().dtypes, collect_sorted_rows(table.read())
    unregister_tables(spark, table.zone)
    table.recover()
    assert (table.read().dtypes, collect_sorted_rows(table.read())) == expected
    assert list(tmp_path.iterdir()) == [Path(table.root)]


def test_table_replace_allows_schema_change(spark, warehouse):
    warehouse.silver("numbers").replace(make_valid_df(spark, 3))
    assert warehouse.silver("numbers").replace(
        spark.sql("SELECT 'x' AS name")
    ).collect()[0].asDict() == {"name": "x"}


def test_table_replace_does_not_drop_managed_table(spark, warehouse):
    table = Table(spark, "default", warehouse.raw_zone)
    make_valid_df(spark, 1).write.saveAsTable(str(table))
    with pytest.raises(ValueError, match="made by something else"):
        table.replace(spark.range(5))
    assert table.read().count() == 1


def test_table_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Table(spark, "raw", "a; DROP TABLE b")


def test_versioned_folder_ignores_failed_write(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "versions"))
    with pytest.raises(FileNotFoundError):
        folder.read()
    folder.replace(make_valid_df(spark, 1))
    with pytest.raises(PySparkException):
        folder.replace(make_failing_df(spark))
    assert folder.read().count() == 1
    folder.replace(make_valid_df(spark, 2))
    assert folder.read().count() == 2


def test_report_round_trips_as_single_standard_csv(spark, tmp_path):
    rows = list(enumerate(["", " 此花区　", 'a,"b"', "x\r\ny", "\\", "#", None]))
    written_df = REPORT.write(
        spark.createDataFrame(rows[::-1], "id int, value string"), str(tmp_path)
    )
    assert collect_sorted_rows(written_df) == sort_rows(rows)
    with open(tmp_path / "report.csv", encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["amount", "key"],
            *([value or "", str(key)] for key, value in rows),
        ]


def test_failed_report_write_keeps_previous_report_and_removes_temp_files(
    spark, tmp_path
):
    REPORT.write(make_valid_df(spark, 5), str(tmp_path))
    REPORT.write(make_valid_df(spark, 1), str(tmp_path))
    with pytest.raises(PySparkException):
        REPORT.write(make_failing_df(spark), str(tmp_path))
    assert (tmp_path / "report.csv").read_text() == "amount,key\n0,0\n"
    assert not list(tmp_path.glob("_*"))


def test_reads_event_calendar_from_csv(spark, tmp_path):
    path = tmp_path / "calendar.csv"
    header = "calendar_name,municipality,event_type,event_year,detail"
    path.write_text(f'{header}\nir,北区,announcement,2020,"a,b"\n', "utf-8-sig")
    assert collect_sorted_rows(read_input(spark, str(path), "event_calendar")) == [
        ("ir", "北区", "announcement", 2020, "a,b")
    ]


def test_staging_uses_checkpoint_dir_and_deletes_temporary_stages(spark):
    retained_files = local_files(materialize(make_valid_df(spark, 1)))
    with temporary_stages():
        (temp_files,) = run_concurrently(
            spark, lambda: local_files(materialize(make_valid_df(spark, 1)))
        )
    assert all(
        file.exists() and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in retained_files
    )
    assert temp_files and not any(file.exists() for file in temp_files)


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    overridden_key = "spark.sql.shuffle.partitions"
    inherited_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {inherited_key: 5}):
        clone = clone_session(spark, {overridden_key: 3})
    assert (
        clone.conf.get(overridden_key),
        clone.conf.get(inherited_key),
        spark.conf.get(overridden_key),
    ) == ("3", "5", "8")


def test_staging_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(cluster_session)
