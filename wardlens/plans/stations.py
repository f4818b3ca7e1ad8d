"""Station coordinates and distances to the event venue, derived from stored geocoder responses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    md5,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from wardlens.columns import DISTANCE, STATION
from wardlens.functions.geo import great_circle_km
from wardlens.operators.lookups import attach
from wardlens.study import VENUE_STATION

# Suffix appended to each station name in the geocoder query.
SEARCH_SUFFIX = "駅, 大阪府"

STATION_SCHEMA = (
    f"{STATION} string, latitude double, longitude double, {DISTANCE} double"
)

_RESPONSE_SCHEMA = "status string, results array<struct<geometry: struct<location: struct<lat: variant, lng: variant>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class Coordinates(NamedTuple):
    """A latitude and longitude, in degrees."""

    latitude: float
    longitude: float


def locate_venue(responses: DataFrame, venue: str = VENUE_STATION) -> Coordinates:
    """Return the venue's coordinates. Raise ``LookupError`` if unresolved, since all distances depend on them."""
    venue_row = _get_resolved_responses(
        responses.filter(col("search_text") == venue + SEARCH_SUFFIX)
    ).first()
    if venue_row is None:
        raise LookupError(f"The geocoder replies do not resolve the venue {venue}")
    return Coordinates(venue_row.latitude, venue_row.longitude)


def get_geocoded_stations(
    responses: DataFrame, venue: str = VENUE_STATION
) -> DataFrame:
    """Return each successfully geocoded station with its coordinates and distance to the venue."""
    distance = great_circle_km(
        col("latitude"), col("longitude"), *map(lit, locate_venue(responses, venue))
    )
    return _get_resolved_responses(responses).withColumn(DISTANCE, distance)


def get_distinct_stations(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null stations in ``sales``."""
    return sales.select(STATION).dropna().distinct()


def station_distances(stations: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Left join coordinates and distance onto ``stations``. Unresolved stations get nulls."""
    return attach(stations, geocoded, [STATION])


def find_unresolved_stations(sales: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the stations in ``sales`` that were not geocoded, with their ``sale_count`` and ``problem``."""
    counts = (
        sales.filter(isnotnull(STATION))
        .groupBy(STATION)
        .agg(count("*").alias("sale_count"))
    )
    joined = attach(counts, _parse_responses(responses), [STATION])
    failure_reason = coalesce("problem", lit("no reply")).alias("problem")
    return joined.filter("latitude IS NULL").select(
        STATION, "sale_count", failure_reason
    )


def _get_resolved_responses(responses: DataFrame) -> DataFrame:
    return _parse_responses(responses).filter("problem IS NULL").drop("problem")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each station's response into the first result's coordinates, or a failure reason in ``problem``."""
    parsed = coalesce(
        _try_parse_json(col("reply_json")),
        _try_parse_json(_deduplicate_json_keys(col("reply_json"))),
    )
    fields = struct(
        isnotnull("reply").alias("complete"),
        try_variant_get("reply", "$[0].status", "string").alias("status"),
        _first_result_coordinate("lat").alias("latitude"),
        _first_result_coordinate("lng").alias("longitude"),
    )
    station = left("search_text", length("search_text") - len(SEARCH_SUFFIX)).alias(
        STATION
    )
    failure_reason = (
        when(~col("complete"), "unreadable reply")
        .when(
            ~col("status").eqNullSafe("OK"),
            concat(lit("status "), coalesce("status", lit("missing"))),
        )
        .when(isnull("latitude") | isnull("longitude"), "no coordinates")
    )
    return (
        responses.filter(col("search_text").endswith(SEARCH_SUFFIX))
        .withColumn("reply", parsed)
        # The generator blocks predicate pushdown, which would make each downstream filter re-parse every response.
        .select(station, inline(array(fields)))
        .withColumn("problem", failure_reason)
        .withColumns(
            {axis: when(isnull("problem"), col(axis)) for axis in Coordinates._fields}
        )
        .select(STATION, *Coordinates._fields, "problem")
    )


def _wrap_with_digest(text: Column) -> Column:
    """Wrap ``text`` and its MD5 digest in a JSON array so that trailing content can be detected.

    Parsers stop after one complete value and ignore the rest. The input cannot feasibly contain its own digest, so
    finding the digest as the second element confirms that the input was exactly one JSON value.
    """
    return concat(lit("["), text, lit(',"'), md5(text), lit('"]'))


def _try_parse_json(text: Column) -> Column:
    """Parse ``text`` as the first element of a variant array. Return null for invalid JSON or duplicate keys."""
    parsed = array(try_parse_json(_wrap_with_digest(text)))
    return get(
        F.filter(
            parsed, lambda value: try_variant_get(value, "$[1]", "string") == md5(text)
        ),
        0,
    )


def _deduplicate_json_keys(text: Column) -> Column:
    """Re-serialize the required fields, keeping the last value of each duplicate key. Return null for invalid JSON."""
    is_valid = get(
        from_json(_wrap_with_digest(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    ) == md5(text)
    return when(is_valid, to_json(from_json(text, _RESPONSE_SCHEMA)))


def _first_result_coordinate(axis: str) -> Column:
    """Extract a coordinate if it is a JSON number. Quoted or bracketed values fail the cast and become null."""
    value = try_variant_get(
        "reply", f"$[0].results[0].geometry.location.{axis}", "variant"
    )
    return to_json(value).try_cast("double")
