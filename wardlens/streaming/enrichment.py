"""Streaming enrichment of incoming sales."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlens.columns import STATION
from wardlens.filesystem import ClusterPath
from wardlens.model.additive import AdditiveModel
from wardlens.plans import stations
from wardlens.plans.cleaning import clean_sales
from wardlens.plans.features import Market
from wardlens.plans.valuation import price_gaps
from wardlens.staging import materialize


def extend_station_lookup(
    arrivals: DataFrame, geocoder_responses_df: DataFrame, lookup_path: str
) -> DataStreamWriter:
    """Append new stations to the Parquet table at ``lookup_path``. Fails fast if the venue is missing.

    Each batch is deduplicated against the table itself, so retries are idempotent.
    Unlike streaming deduplication, a per-batch ``distinct`` reduces a hot station's rows before the shuffle.
    """
    geocoded_df = materialize(stations.get_geocoded_stations(geocoder_responses_df))
    ClusterPath(arrivals.sparkSession, lookup_path).make_folder()

    def append_new_stations(batch_df: DataFrame, _: int) -> None:
        existing_df = batch_df.sparkSession.read.schema(
            stations.STATION_SCHEMA
        ).parquet(lookup_path)
        new_stations_df = stations.get_distinct_stations(batch_df).join(
            existing_df, STATION, "left_anti"
        )
        stations.station_distances(new_stations_df, geocoded_df).write.parquet(
            lookup_path, mode="append"
        )

    return (
        clean_sales(arrivals)
        .select(STATION)
        .writeStream.foreachBatch(append_new_stations)
    )


def score_arrivals(
    arrivals: DataFrame, market: Market, model: AdditiveModel, output_path: str
) -> DataStreamWriter:
    """Score incoming city sales using ``model`` and the market's lookups, and append them to ``output_path``.

    The stream is stateless, and the file sink commits each batch exactly once. Hot keys come from the market data.
    """
    scored_df = model.expecting(market.features()).transform(
        market.features_of_arrivals(clean_sales(arrivals))
    )
    return (
        price_gaps(scored_df).writeStream.format("parquet").option("path", output_path)
    )
