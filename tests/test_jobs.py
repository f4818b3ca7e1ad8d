"""Tests for the batch jobs and their CLI commands, including idempotency and failure recovery."""

import csv

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.made_up import (
    make_files_df,
    make_raw_sales_df,
    make_sale,
    make_sales_csv,
    make_utf8_file,
)
from tests.support import unregister_tables, collect_sorted_rows
from wardlens import cli
from wardlens.jobs import revisions
from wardlens.jobs import warehouse as jobs
from wardlens.plans.cleaning import clean_sales
from wardlens.queries import inputs, loading
from wardlens.sources.tables import Table
from wardlens.sources.versions import VersionedFolder


def run(warehouse, command, *args):
    """Run a CLI command with existing data files but an empty catalog, like a new process without a metastore."""
    unregister_tables(warehouse.spark, warehouse.raw_zone, warehouse.silver_zone)
    zone_args = [
        "--root",
        warehouse.root,
        "--raw-zone",
        warehouse.raw_zone,
        "--silver-zone",
        warehouse.silver_zone,
    ]
    cli.main([command, *zone_args, *map(str, args)])


def source_path_args(spark, data_dir):
    return [
        f"--{source}={folder}"
        for source, folder in inputs.get_source_folders(spark, data_dir)
        ._asdict()
        .items()
    ]


def stop(*_, **__):
    raise InterruptedError


def test_rebuild_after_interruption_matches_initial_build(
    spark, warehouse, awkward_data, monkeypatch
):
    initial_stats = collect_sorted_rows(loading.rebuild_warehouse(spark, awkward_data))
    assert initial_stats == [
        ("raw", "guests", 1, 0),
        ("raw", "lodgings", 1, 0),
        ("raw", "residents", 1, 0),
        ("raw", "transactions", 3, 3 * 17),
        ("silver", "guests", 1, 0),
        ("silver", "lodgings", 1, 0),
        ("silver", "residents", 1, 0),
        ("silver", "transactions", 2, 2 * 15),
    ]
    options = source_path_args(spark, awkward_data)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "clean_sales", stop)
        run(warehouse, "rebuild-warehouse", *options)
    run(warehouse, "rebuild-warehouse", *options)
    assert collect_sorted_rows(jobs.compute_table_stats(warehouse)) == initial_stats


def test_rebuild_from_empty_sources_creates_empty_tables(warehouse, tmp_path):
    jobs.rebuild(
        warehouse, jobs.Deliveries(*[made_up.folder(tmp_path / "nothing", {})] * 4)
    )
    assert (
        collect_sorted_rows(
            jobs.compute_table_stats(warehouse), "row_count", "null_cells"
        )
        == [(0, 0)] * 8
    )


def test_materialize_sql_overwrites_target_only_on_success(warehouse, tmp_path):
    input_dir = made_up.folder(
        tmp_path / "in", {"2020.csv": make_sales_csv([make_sale(), make_sale("西区")])}
    )
    run(warehouse, "load", "transactions", input_dir)
    target = warehouse.silver("picked")
    sql_file = tmp_path / "pick.sql"
    query = "SELECT municipality, ';' AS mark FROM raw_transactions WHERE municipality LIKE '%西区'; -- it's done\n"
    sql_file.write_text(query, "utf-8")
    for _ in range(2):
        run(warehouse, "materialize-sql", sql_file, target)
    for statement in (
        "SELECT raise_error('no')::string AS municipality",
        f"DROP TABLE {target}",
    ):
        sql_file.write_text(statement)
        with pytest.raises(PySparkException):
            run(warehouse, "materialize-sql", sql_file, target)
    target.recover()
    assert collect_sorted_rows(target.read()) == [("大阪市西区", ";")]


def test_replace_year_overwrites_one_partition_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    existing_records = [
        make_sale(year=2024, price=1),
        make_sale(year=None, price=2),
        make_sale(year=2025, price=3),
    ]
    jobs.store_raw_sales(warehouse, make_raw_sales_df(spark, existing_records))
    records = [
        make_sale(year=2025, price=4),
        make_sale(year=2025, price=4),
        make_sale(year=2024, price=5),
        make_sale(year=None, price=6),
    ]
    input_dir = made_up.folder(
        tmp_path / "in",
        {"2025_a.csv": make_sales_csv(records), "2024_a.csv": make_sales_csv(records)},
    )
    table = warehouse.raw("transactions")
    original_rows = collect_sorted_rows(table.read())

    with pytest.raises(SystemExit, match="no file for 2023"):
        run(warehouse, "replace-year", 2023, input_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partition", stop)
        run(warehouse, "replace-year", 2025, input_dir)
    assert collect_sorted_rows(table.read()) == original_rows

    run(warehouse, "replace-year", 2025, input_dir)
    first_run_rows = collect_sorted_rows(table.read(), "transaction_price", "id")
    run(warehouse, "replace-year", 2025, input_dir)
    assert (
        collect_sorted_rows(table.read(), "transaction_price", "id") == first_run_rows
    )
    assert first_run_rows[:2] == [("1", "s00000"), ("2", "s00001")] and [
        price for price, _ in set(first_run_rows[2:])
    ] == ["4", "4"]
    assert collect_sorted_rows(
        warehouse.raw("set_aside_2025").read(), "transaction_price"
    ) == [("5",), ("6",)]
    assert warehouse.silver("transactions").read().count() == 4


@pytest.mark.parametrize(
    ("year", "records", "prices"),
    [(2026, [make_sale(year=2026, price=2)], ["1", "2"]), (2025, [], [])],
)
def test_replace_year_can_add_or_clear_a_partition(
    spark, warehouse, year, records, prices
):
    jobs.store_raw_sales(
        warehouse, make_raw_sales_df(spark, [make_sale(year=2025, price=1)])
    )
    assert revisions.replace_reissued_year(
        warehouse, make_files_df(spark, {f"{year}.csv": make_sales_csv(records)}), year
    )
    assert collect_sorted_rows(
        warehouse.raw("transactions").read(), "transaction_price"
    ) == [(price,) for price in prices]


@pytest.mark.parametrize(("year", "reissued"), [(2020, 3), (2025, 0)])
def test_replace_year_query_flags_only_reissued_rows(
    spark, awkward_data, year, reissued
):
    result_df = loading.replace_reissued_year(spark, awkward_data, year)
    unchanged_ids = [
        (sale["id"],)
        for sale in made_up.make_edge_case_sales()
        if not (reissued and (sale["transaction_period"] or "").startswith(str(year)))
    ]
    assert result_df.filter("reissued").count() == reissued
    assert collect_sorted_rows(result_df.filter("NOT reissued"), "id") == unchanged_ids


def test_merge_upserts_latest_revision_by_file_name_and_row_order(
    spark, warehouse, tmp_path
):
    existing_rows = [("北区", 1, 1, 1, 1, 2020), ("西区", 2, 2, 2, 2, 2020)]
    jobs.clean_residents(
        warehouse, made_up.table(spark, "raw_residents", existing_rows)
    )
    header = "区名,男,女,計,世帯数"
    revision_files = {
        "2020_b.csv": make_utf8_file(header, *["北区,7,7,7,7"] * 9, "北区,5,,5,5"),
        "2020_a.csv": make_utf8_file(header, *["北区,9,9,9,9"] * 20),
        "2025_a.csv": make_utf8_file(header, "大阪府大阪市北区,3,3,3,3"),
    }
    expected = [
        ("北区", 3, 3, 3, 3, 2025, "inserted"),
        ("北区", 5, None, 5, 5, 2020, "updated"),
        ("西区", 2, 2, 2, 2, 2020, "kept"),
    ]
    assert (
        collect_sorted_rows(
            revisions.merge_resident_revisions(
                warehouse, make_files_df(spark, revision_files)
            )
        )
        == expected
    )
    run(warehouse, "merge-residents", made_up.folder(tmp_path / "in", revision_files))
    assert collect_sorted_rows(warehouse.silver("residents").read()) == [
        row[:-1] for row in expected
    ]


def test_merge_fails_on_duplicate_target_keys(spark, warehouse):
    duplicate_key_rows = [("北区", 1, 1, 1, 1, 2020), ("北区", 2, 2, 2, 2, 2020)]
    jobs.clean_residents(
        warehouse, made_up.table(spark, "raw_residents", duplicate_key_rows)
    )
    with pytest.raises(PySparkException, match="holds a key twice"):
        revisions.merge_resident_revisions(
            warehouse,
            make_files_df(spark, {"2021.csv": make_utf8_file("区名,男", "西区,1")}),
        )
    assert (
        collect_sorted_rows(warehouse.silver("residents").read()) == duplicate_key_rows
    )


def test_late_arriving_sales_update_subsequent_lags_idempotently(spark, warehouse):
    initial_sales = [
        make_sale(year=2014, price=10, area=1),
        make_sale(year=2015, price=20, area=1),
        make_sale(year=2017, price=40, area=1),
    ]
    late_sales = [
        make_sale(year=2015, price=30, area=1),
        make_sale(year=2018, price=50, area=1),
    ]
    sales_df = clean_sales(make_raw_sales_df(spark, initial_sales + late_sales))
    table = warehouse.silver("lags")
    late_df = sales_df.filter("id >= 's00003'")
    revisions.build_ward_lags(table, sales_df.filter("id < 's00003'"))
    expected = [
        (2014, 10.0, None),
        (2015, 25.0, 10.0),
        (2017, 40.0, 25.0),
        (2018, 50.0, 40.0),
    ]
    columns = ("transaction_year", "median_price_per_sqm", "median_price_1year_ago")
    for outcomes in (["kept", "updated", "updated", "inserted"], ["kept"] * 4):
        refreshed_df = revisions.refresh_ward_lags(table, sales_df, late_df)
        assert collect_sorted_rows(refreshed_df, *columns, "outcome") == [
            (*row, outcome) for row, outcome in zip(expected, outcomes)
        ]
        assert collect_sorted_rows(table.read(), *columns) == expected


def test_study_accepts_per_event_calendars_and_precomputed_station_lookup(
    spark, warehouse, tmp_path
):
    sales = [
        make_sale(year=year, price=year * 10_000, nearest_station="甲")
        for year in (2019, 2020, 2021, 2022)
    ]
    data_dir = made_up.write_edge_case_dataset(
        tmp_path / "data", transaction_files=[("2022.csv", make_sales_csv(sales))]
    )
    header = "municipality,event_type,year,detail"
    reference_files = {
        "expo.csv": make_utf8_file(header, "北区,announcement,2020,x"),
        "ir.csv": make_utf8_file(header, '北区,implementation,2021,"x, y"'),
        "stations.csv": make_utf8_file(
            "nearest_station,latitude,longitude,distance_to_yumeshima_km",
            "甲,34.7,135.5,12.5",
        ),
    }
    reference_dir = made_up.folder(tmp_path / "kept", reference_files)
    output_dir = tmp_path / "out"
    options = [
        *source_path_args(spark, data_dir),
        "--output",
        output_dir,
        "--training-years",
        2019,
        2021,
    ]
    options += [
        "--calendar",
        f"expo={reference_dir}/expo.csv",
        f"ir={reference_dir}/ir.csv",
    ]
    run(
        warehouse,
        "publish-study",
        *options,
        "--station-distances",
        f"{reference_dir}/stations.csv",
    )

    model_df = VersionedFolder(spark, str(output_dir / "price_model")).read()
    assert collect_sorted_rows(model_df.filter("term = 'intercept'"), "score") == [
        (2020 * 10_000,)
    ]
    active_flags_df = model_df.filter(
        "low_a = 1 AND high_a = 2 AND feature_b IS NULL AND term LIKE '%_flag'"
    )
    assert collect_sorted_rows(active_flags_df, "term") == [
        ("expo_announcement_flag",),
        ("ir_implementation_flag",),
    ]
    lookup_df = VersionedFolder(spark, str(output_dir / "station_distances")).read(
        "csv", header=True
    )
    assert collect_sorted_rows(lookup_df) == [("甲", "34.7", "135.5", "12.5")]

    options = [
        "--calendar",
        f"fair={reference_dir}/expo.csv",
        "--station-distances",
        f"{reference_dir}/stations.csv",
    ]
    run(
        warehouse,
        "appraise",
        *options,
        "--model",
        output_dir / "price_model",
        "--output",
        tmp_path / "appraised",
    )
    appraisals_df = VersionedFolder(
        spark, str(tmp_path / "appraised/appraisals")
    ).read()
    assert collect_sorted_rows(appraisals_df, "transaction_price", "ward_rank") == [
        (year * 10_000, 1) for year in range(2019, 2023)
    ]
    assert len(list((output_dir / "price_model").iterdir())) == 1


def test_cli_lists_and_runs_queries(spark, tiny_data, tmp_path, capsys):
    cli.main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.available_queries())
    cli.main(["query", "sale_counts", tiny_data, "--output", str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts")).filter("grain = 'city'").count()
        == 1
    )
