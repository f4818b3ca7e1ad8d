"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlens.columns import STATION
from wardlens.jobs import appraisal, publishing, revisions, tuning, warehouse
from wardlens.jobs.warehouse import SUBJECTS, Deliveries
from wardlens.model.validation import BIN_LIMITS, SMOOTHINGS
from wardlens.operators.lookups import require_unique_keys
from wardlens.plans import stations
from wardlens.plans.features import Market
from wardlens.queries import (
    features,
    forecasts,
    loading,
    modelling,
    prices,
    profiles,
    reports,
    streams,
    trends,
)
from wardlens.session import get_session
from wardlens.sources.dataset import read_event_history, read_strict_csv, read_input
from wardlens.sources.files import read_folder
from wardlens.sources.tables import Table, Warehouse
from wardlens.streaming import ingest
from wardlens.study import TRAINING_YEARS, Years


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in (
            loading,
            features,
            profiles,
            prices,
            trends,
            modelling,
            forecasts,
            reports,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_queries(_: Namespace) -> None:
    """List the queries and what each returns."""
    for name, function in available_queries().items():
        print(f"{name:30}{inspect.getdoc(function)}")


def query(options: Namespace) -> None:
    """Run one query on a folder of input tables; show its first rows or write all of them."""
    function = available_queries()[options.name]
    chosen = {"model_path": options.model} if options.model else {}
    if not chosen.keys() <= inspect.signature(function).parameters.keys():
        raise SystemExit(f"{options.name} uses no saved model")
    result = function(get_session(), options.data_dir, **chosen)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def load(options: Namespace) -> None:
    """Replace one subject's raw and silver tables from a folder of delivered files."""
    warehouse.rebuild_subject(
        _open_warehouse(options), options.subject, options.folder, options.strict
    )


def rebuild_warehouse(options: Namespace) -> None:
    """Replace all raw and silver tables from the delivered files."""
    target = _open_warehouse(options)
    warehouse.rebuild(target, _get_source_paths(options), options.strict)
    warehouse.compute_table_stats(target).show()


def materialize_sql(options: Namespace) -> None:
    """Replace a table with the result of a SQL file, which may read raw_transactions, raw_guests and so on."""
    source = _open_warehouse(options)
    warehouse.register_raw_views(source)
    zone, _, name = options.table.partition(".")
    warehouse.materialize_sql_file(
        options.sql_file, Table(source.spark, zone, name, source.root)
    )


def replace_year(options: Namespace) -> None:
    """Swap one year of the raw sales table for re-issued files, then clean the sales again."""
    target = _open_warehouse(options)
    files = read_folder(target.spark, options.folder, f"{options.year}*")
    if not revisions.replace_reissued_year(target, files, options.year):
        raise SystemExit(
            f"{options.folder} holds no file for {options.year}; nothing was changed"
        )
    warehouse.clean_sales(target, target.raw("transactions").read())


def merge_residents(options: Namespace) -> None:
    """Merge revised resident files into the silver residents table."""
    target = _open_warehouse(options)
    merged = revisions.merge_resident_revisions(
        target, read_folder(target.spark, options.folder)
    )
    merged.groupBy("outcome").count().show()


def ingest_new_files(options: Namespace) -> None:
    """Append the sale files that have arrived since the last run to a raw and a silver table."""
    ingest.pick_up_new_files(
        get_session(), options.inbox, options.root, options.files_per_batch
    )


def publish_study(options: Namespace) -> None:
    """Run the whole study, from the delivered files to the dashboard files."""
    target = _open_warehouse(options)
    calendar = _read_calendars(target.spark, options)
    geocoded = _read_geocoded_stations(target.spark, options)
    training_years = Years(*options.training_years)
    publishing.publish_study(
        target,
        _get_source_paths(options),
        calendar,
        geocoded,
        options.output,
        training_years,
    )


def appraise(options: Namespace) -> None:
    """Value, explain and forecast every sale of the silver tables with a saved model, and rank the wards."""
    appraisal.appraise(_market(options), options.model, options.output)


def tune_model(options: Namespace) -> None:
    """Choose the price model's bins and smoothing on later years of the silver tables, and save it as a pipeline."""
    report = tuning.publish_validated_model(
        _market(options), options.output, options.max_bins, options.smoothing
    )
    report.orderBy("setting_no", "fold").show(report.count())


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    zones = argparse.ArgumentParser(add_help=False)
    zones.add_argument(
        "--root", help="folder for new zones (default: the session's warehouse folder)"
    )
    zones.add_argument("--raw-zone", default="raw")
    zones.add_argument("--silver-zone", default="silver")
    folders = argparse.ArgumentParser(add_help=False)
    for subject in SUBJECTS:
        folders.add_argument(f"--{subject}", required=True, metavar="FOLDER")
    strictness = argparse.ArgumentParser(add_help=False)
    strictness.add_argument(
        "--strict", action="store_true", help="stop on a sale's unreadable number"
    )
    study = argparse.ArgumentParser(add_help=False)
    study.add_argument(
        "--calendar",
        required=True,
        nargs="+",
        help="the event calendar as Parquet or .csv, or EVENT=FILE per event",
    )
    places = study.add_mutually_exclusive_group(required=True)
    places.add_argument(
        "--geocode-replies", help="the stored geocoder replies, as Parquet or .csv"
    )
    places.add_argument(
        "--station-distances",
        help="a CSV lookup of stations that have been placed before",
    )
    study.add_argument("--output", required=True, metavar="FOLDER")

    parser = argparse.ArgumentParser(prog="wardlens")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add(list_queries)
    arguments = add(query)
    arguments.add_argument("name", choices=available_queries(), metavar="NAME")
    arguments.add_argument("data_dir")
    arguments.add_argument(
        "--model",
        help="a saved model to use in place of the folder's price_model_terms",
    )
    arguments.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    arguments = add(load, zones, strictness)
    arguments.add_argument("subject", choices=SUBJECTS)
    arguments.add_argument("folder")
    add(rebuild_warehouse, zones, folders, strictness)
    arguments = add(materialize_sql, zones)
    arguments.add_argument("sql_file")
    arguments.add_argument("table", metavar="ZONE.TABLE")
    arguments = add(replace_year, zones)
    arguments.add_argument("year", type=int)
    arguments.add_argument("folder")
    add(merge_residents, zones).add_argument("folder")
    arguments = add(ingest_new_files)
    arguments.add_argument("inbox")
    arguments.add_argument(
        "root", help="folder for the two tables and the record of progress"
    )
    arguments.add_argument("--files-per-batch", type=int, default=10_000)
    arguments = add(publish_study, zones, folders, study)
    arguments.add_argument(
        "--training-years",
        type=int,
        nargs=2,
        default=TRAINING_YEARS,
        metavar=("FIRST", "LAST"),
    )
    arguments = add(appraise, zones, study)
    arguments.add_argument(
        "--model",
        required=True,
        help="a saved model, such as the study's folder price_model",
    )
    arguments = add(tune_model, zones, study)
    arguments.add_argument("--max-bins", type=int, nargs="+", default=BIN_LIMITS)
    arguments.add_argument("--smoothing", type=float, nargs="+", default=SMOOTHINGS)
    return parser


def _open_warehouse(options: Namespace) -> Warehouse:
    zones = Warehouse(
        get_session(), options.root, options.raw_zone, options.silver_zone
    )
    warehouse.recover_tables(zones)
    return zones


def _market(options: Namespace) -> Market:
    source = _open_warehouse(options)
    calendar = _read_calendars(source.spark, options)
    return publishing.stored_market(
        source, calendar, lambda: _read_geocoded_stations(source.spark, options)
    )


def _read_calendars(spark: SparkSession, options: Namespace) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (_read_calendar(spark, source) for source in options.calendar),
    )


def _read_calendar(spark: SparkSession, source: str) -> DataFrame:
    if of_one_event := re.fullmatch(r"(\w+)=(.+)", source):
        return read_event_history(spark, path=of_one_event[2], event=of_one_event[1])
    return read_input(spark, source, "event_calendar")


def _read_geocoded_stations(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.geocode_replies:
        return stations.get_geocoded_stations(
            read_input(spark, options.geocode_replies, "geocode_replies")
        )
    lookup = read_strict_csv(spark, options.station_distances, stations.STATION_SCHEMA)
    return require_unique_keys(lookup, [STATION], options.station_distances)


def _get_source_paths(options: Namespace) -> Deliveries:
    return Deliveries(*(getattr(options, subject) for subject in SUBJECTS))
