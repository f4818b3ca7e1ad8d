"""Tests that streaming jobs match the batch results regardless of arrival order or micro-batch replay."""

import random
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.made_up import make_model_cells, make_sale, make_sales_csv
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    session_settings,
)
from wardlens.model import additive
from wardlens.operators import lookups
from wardlens.plans.cleaning import clean_sales
from wardlens.plans.features import Market
from wardlens.queries import inputs, loading, streams
from wardlens.sources.dataset import read_table, table_path
from wardlens.sources.versions import VersionedFolder
from wardlens.streaming import enrichment, ingest, summaries
from wardlens.streaming.runner import (
    run_available_now,
    replay_arrivals,
    read_arrivals_stream,
)


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Run a job on the shuffled edge-case sales in two batches, simulating a crash before the first commit."""

    def run(build_writer):
        sales = made_up.make_edge_case_sales()
        random.Random(5).shuffle(sales)
        landing = made_up.folder(tmp_path / "landing", {})
        checkpoint = tmp_path / "progress"
        pq.write_table(
            made_up.make_arrow_table("raw_transactions", sales[:30]),
            f"{landing}/first.parquet",
        )
        run_available_now(
            build_writer(read_arrivals_stream(spark, landing, 1)), str(checkpoint)
        )
        delete_last_commit(checkpoint)
        pq.write_table(
            made_up.make_arrow_table("raw_transactions", sales[30:]),
            f"{landing}/second.parquet",
        )
        resumed_query = run_available_now(
            build_writer(read_arrivals_stream(spark, landing, 1)), str(checkpoint)
        )
        assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]

    return run


def test_medians_are_idempotent_on_replay(
    spark, run_with_a_stop, awkward_data, tmp_path
):
    table = VersionedFolder(spark, str(tmp_path / "table"))
    run_with_a_stop(
        lambda stream_df: summaries.ward_quarter_medians(
            stream_df, table, str(tmp_path / "tally")
        )
    )
    assert_tables_equal(
        table.read().toArrow(), run_reference_sql("ward_quarter_medians", awkward_data)
    )


def test_medians_ignore_partially_written_state(spark, awkward_data, tmp_path):
    table = VersionedFolder(spark, str(tmp_path / "table"))
    state_dir = tmp_path / "tally"
    sales = made_up.make_edge_case_sales()
    landing = made_up.folder(tmp_path / "landing", {})
    checkpoint = tmp_path / "progress"

    def ingest_batch(name, rows):
        pq.write_table(
            made_up.make_arrow_table("raw_transactions", rows),
            f"{landing}/{name}.parquet",
        )
        run_available_now(
            summaries.ward_quarter_medians(
                read_arrivals_stream(spark, landing, 1), table, str(state_dir)
            ),
            str(checkpoint),
        )

    ingest_batch("first", sales[:900])
    delete_last_commit(checkpoint)
    for state_file in [
        *sorted(state_dir.glob("*/*/*.parquet"))[::2],
        *state_dir.glob("*/_SUCCESS"),
    ]:
        state_file.unlink()
    ingest_batch("second", sales[900:905])
    ingest_batch("third", sales[905:])
    assert_tables_equal(
        table.read().toArrow(), run_reference_sql("ward_quarter_medians", awkward_data)
    )


def test_medians_limit_state_file_count_and_read_only_affected_quarters(
    spark, tmp_path
):
    table = VersionedFolder(spark, str(tmp_path / "table"))
    state_dir = tmp_path / "tally"
    landing = made_up.folder(tmp_path / "landing", {})

    def ingest_batches(batches):
        for name, rows in batches.items():
            pq.write_table(
                made_up.make_arrow_table("raw_transactions", rows),
                f"{landing}/{name}.parquet",
            )
        writer = summaries.ward_quarter_medians(
            read_arrivals_stream(spark, landing, 1), table, str(state_dir)
        )
        run_available_now(writer, str(tmp_path / "progress"))

    ingest_batches({"early": [make_sale(quarter=1, price=7, area=1)]})
    (q1_state_file,) = state_dir.glob("*/*/*.parquet")
    q1_state_file.write_bytes(b"spoilt on purpose, so that reading it would fail")
    ingest_batches(
        {
            price: [make_sale(quarter=2 + price % 2, price=price, area=1)]
            for price in range(8)
        }
    )
    medians = collect_sorted_rows(
        table.read(), "transaction_quarter", "sale_count", "median_price_per_sqm"
    )
    assert medians == [(1, 1, 7.0), (2, 4, 3.0), (3, 4, 4.0)]
    assert len(list(state_dir.glob("*/*/*.parquet"))) == 4


def test_monthly_arrivals_are_idempotent_on_replay(
    spark, run_with_a_stop, awkward_data, tmp_path
):
    table = VersionedFolder(spark, str(tmp_path / "table"))
    run_with_a_stop(lambda stream_df: summaries.monthly_arrivals(stream_df, table))
    assert_tables_equal(
        table.read().toArrow(), run_reference_sql("monthly_arrivals", awkward_data)
    )


def test_retention_deletes_only_old_versions_from_current_run(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(summaries, "KEPT_VERSIONS", 2)
    made_up.folder(tmp_path / "table" / "version-000001", {"left by another run": b""})
    table = VersionedFolder(spark, str(tmp_path / "table"))
    stream_df = replay_arrivals(
        spark,
        table_path(awkward_data, "raw_transactions"),
        str(tmp_path / "landing"),
        3,
    )
    run_available_now(
        summaries.monthly_arrivals(stream_df, table), str(tmp_path / "progress")
    )
    assert sorted(int(path.name[-1]) for path in (tmp_path / "table").iterdir()) == [
        1,
        3,
        4,
    ]
    assert_tables_equal(
        table.read().toArrow(), run_reference_sql("monthly_arrivals", awkward_data)
    )


def test_station_lookup_has_no_duplicates_after_replay(
    spark, run_with_a_stop, awkward_data, tmp_path
):
    replies_df = read_table(spark, awkward_data, "geocode_replies")
    output_path = str(tmp_path / "table")
    run_with_a_stop(
        lambda stream_df: enrichment.extend_station_lookup(
            stream_df, replies_df, output_path
        )
    )
    assert_tables_equal(
        spark.read.parquet(output_path).toArrow(),
        run_reference_sql("station_distance_table", awkward_data),
    )


def test_scores_each_sale_exactly_once(spark, run_with_a_stop, awkward_data, tmp_path):
    market, model = inputs.market_and_model(spark, awkward_data)
    run_with_a_stop(
        lambda stream_df: enrichment.score_arrivals(
            stream_df, market, model, str(tmp_path / "table")
        )
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "table")).toArrow(),
        run_reference_sql("price_gaps", awkward_data),
    )


def test_stream_salts_historically_skewed_category(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(additive, "PLANNED_CATEGORIES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(lookups, "is_small", lambda df: "_parts" in df.columns)
    cells_df = made_up.table(
        spark,
        "price_model_terms",
        make_model_cells((1,), (5, ("t", "hot")), (7, ("t", "3"))),
    )
    landing = str(tmp_path / "landing")
    output_path = str(tmp_path / "scored")
    spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) AS t"
    ).write.parquet(landing)
    history_df = spark.read.parquet(landing)
    model = additive.AdditiveModel(cells_df, {"t"}).expecting(history_df)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        scored_df = model.transform(
            spark.readStream.schema(history_df.schema).parquet(landing)
        )
        writer = (
            scored_df.withColumn("task", spark_partition_id())
            .writeStream.format("parquet")
            .option("path", output_path)
        )
        run_available_now(writer, str(tmp_path / "progress"))
    rows = spark.read.parquet(output_path).collect()
    assert Counter(row.prediction for row in rows) == {6: 1000, 8: 1, 1: 999}
    assert max(Counter(row.task for row in rows if row.t == "hot").values()) < 350


@pytest.mark.parametrize("year", [2014, 2021, 2026])
def test_incremental_features_for_unseen_year_match_full_rebuild(
    spark, awkward_data, year
):
    sales_df, *statistics_dfs = inputs.silver_tables(spark, awkward_data)
    stations_df = inputs.geocoded_stations(spark, awkward_data)
    calendar_df = read_table(spark, awkward_data, "event_calendar")
    is_target_year = sales_df["transaction_year"].eqNullSafe(year)
    market = Market.prepare(
        sales_df.filter(~is_target_year),
        *statistics_dfs,
        calendar_df,
        lambda: stations_df,
    )
    expected = run_reference_sql("feature_table", awkward_data).filter(
        pc.field("transaction_year") == year
    )
    assert_tables_equal(
        market.features_of_arrivals(sales_df.filter(is_target_year)).toArrow(), expected
    )


def test_computes_lag_features_for_any_future_year(spark, tmp_path):
    historical_sales = made_up.assign_sale_ids(
        [make_sale(year=2020, price=10, area=1), make_sale(year=2025, price=20, area=1)]
    )
    market = inputs.market(
        spark,
        made_up.write_edge_case_dataset(tmp_path, raw_transactions=historical_sales),
    )
    new_sales_df = clean_sales(
        made_up.make_raw_sales_df(
            spark, [make_sale(year=year) for year in (None, 2020, 2025, 2031, 9999)]
        )
    )
    lags = collect_sorted_rows(
        market.features_of_arrivals(new_sales_df),
        "id",
        "median_price_1year_ago",
        "median_price_2year_ago",
    )
    assert [row[1:] for row in lags] == [
        (None, None),
        (None, None),
        (10, None),
        (20, 10),
        (20, 10),
    ]


def test_ingests_each_file_once_with_matching_raw_and_silver_ids(spark, tmp_path):
    inbox = made_up.folder(
        tmp_path / "inbox",
        {"2025.csv": make_sales_csv([make_sale(price=1), make_sale(price=1)])},
    )
    assert (
        ingest.pick_up_new_files(spark, inbox, str(tmp_path), files_per_batch=1).count()
        == 2
    )
    for zone in ("raw", "silver"):
        delete_last_commit(tmp_path / f"{zone}-progress")
    made_up.folder(
        tmp_path / "inbox",
        {
            "2014.csv": make_sales_csv(
                [make_sale(year=2014, price=2), make_sale(municipality="堺市")]
            )
        },
    )
    silver_df = ingest.pick_up_new_files(spark, inbox, str(tmp_path), files_per_batch=1)
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    assert (
        collect_sorted_rows(silver_df, "transaction_price") == [(1,), (1,), (2,)]
        and raw_df.count() == 4
    )
    assert collect_sorted_rows(silver_df) == collect_sorted_rows(clean_sales(raw_df))


def test_streaming_ingest_matches_batch_load(spark, small_data):
    expected = Counter(
        collect_sorted_rows(clean_sales(loading.load_transactions(spark, small_data)))
    )
    assert (
        Counter(collect_sorted_rows(streams.stream_files_to_silver(spark, small_data)))
        == expected
    )


def test_replays_all_rows_of_single_file_table_in_multiple_batches(
    spark, tiny_data, tmp_path
):
    stream_df = replay_arrivals(
        spark,
        table_path(tiny_data, "raw_transactions"),
        str(tmp_path / "landing"),
        batches=3,
    )
    progress = run_available_now(
        stream_df.writeStream.format("noop"), str(tmp_path / "progress")
    ).recentProgress
    assert len(progress) == 3
    assert (
        sum(batch.numInputRows for batch in progress)
        == read_table(spark, tiny_data, "raw_transactions").count()
    )


def test_station_stream_raises_when_venue_is_missing(spark, tmp_path):
    with pytest.raises(LookupError):
        streams.stream_station_distances(
            spark, made_up.write_edge_case_dataset(tmp_path, geocode_replies=[])
        )
