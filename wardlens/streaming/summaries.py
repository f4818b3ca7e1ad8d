"""Running aggregates of incoming sales, each upserted into a ``VersionedFolder`` on every micro-batch."""

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from wardlens.columns import QUARTER, UNIT_PRICE, WARD, YEAR
from wardlens.filesystem import ClusterPath
from wardlens.functions.quarters import quarter_start
from wardlens.operators.merging import upsert
from wardlens.plans.cleaning import clean_sales
from wardlens.plans.prices import compute_median_prices, with_unit_price
from wardlens.sources.versions import VersionedFolder
from wardlens.staging import materialize, temporary_stages
from wardlens.streaming.state import PartitionedState

# A sale is late if it arrives after the end of the following quarter.
LATE_AFTER_MONTHS = 6

# Each summary version is retained for this many batches, giving active readers time to finish.
KEPT_VERSIONS = 20

# Limits state stores for ``monthly_arrivals``: it has only a few thousand keys, but gets a store per shuffle partition.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 4}

_WARD_QUARTER_KEYS = [WARD, YEAR, QUARTER]


def ward_quarter_medians(
    arrivals: DataFrame, table: VersionedFolder, state_dir: str
) -> DataStreamWriter:
    """Maintain the exact median unit price, sale count and latest arrival time per ward and quarter.

    An exact median needs all of a quarter's prices, which is too much for one state entry. They are stored as counts
    per price in a ``PartitionedState`` instead, and each batch reads and rewrites only the affected quarters.
    """
    state = PartitionedState(arrivals.sparkSession, state_dir, "quarter_no")
    upsert_batch = _make_upsert_fn(table, _WARD_QUARTER_KEYS)

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        by_price = counts_df.groupBy("quarter_no", *_WARD_QUARTER_KEYS, UNIT_PRICE)
        return by_price.agg(
            F.sum("sales").alias("sales"), F.max("received_at").alias("received_at")
        )

    @temporary_stages()
    def update_medians(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.withColumns(
            {"quarter_no": col(YEAR) * 10 + col(QUARTER), "sales": lit(1)}
        )
        updated_counts_df = state.update(
            batch_id, materialize(aggregate_counts(counts_df)), aggregate_counts
        )
        medians_df = compute_median_prices(
            updated_counts_df, _WARD_QUARTER_KEYS, weight="sales"
        ).drop("priced_count")
        latest_df = updated_counts_df.groupBy(*_WARD_QUARTER_KEYS).agg(
            F.max("received_at").alias("last_received_at")
        )
        upsert_batch(medians_df.join(latest_df, _WARD_QUARTER_KEYS))

    sales_df = with_unit_price(clean_sales(arrivals, "received_at")).filter(
        isnotnull(YEAR)
    )
    return sales_df.select(
        *_WARD_QUARTER_KEYS, UNIT_PRICE, "received_at"
    ).writeStream.foreachBatch(update_medians)


def monthly_arrivals(arrivals: DataFrame, table: VersionedFolder) -> DataStreamWriter:
    """Maintain total, late and undated sale counts per ward and arrival month.

    The state is only three counters per ward and month, so read ``arrivals`` in a session with ``SMALL_STATE_CONF``.
    Batches emit running totals, so the upserts are idempotent.
    """
    arrival_month = trunc(col("received_at").cast("date"), "month")
    is_late = arrival_month >= add_months(
        quarter_start(col(YEAR), col(QUARTER)), LATE_AFTER_MONTHS
    )
    counts_df = (
        clean_sales(arrivals, "received_at")
        .groupBy(WARD, arrival_month.alias("month_start"))
        .agg(
            count("*").alias("sale_count"),
            count_if(is_late).alias("late_count"),
            count_if(isnull(YEAR)).alias("undated_count"),
        )
    )
    upsert_batch = _make_upsert_fn(table, [WARD, "month_start"])
    return counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: upsert_batch(batch_df)
    )


def _make_upsert_fn(
    table: VersionedFolder, keys: Sequence[str]
) -> Callable[[DataFrame], None]:
    """Return a function that upserts changes into ``table`` and expires the oldest versions it wrote itself."""
    written_versions = deque()

    def upsert_batch(changes_df: DataFrame) -> None:
        if table.current_location() is not None:
            changes_df = upsert(
                table.read(schema=changes_df.schema), changes_df, keys
            ).drop("outcome")
        written_versions.append(ClusterPath(table.spark, table.replace(changes_df)))
        if len(written_versions) > KEPT_VERSIONS:
            written_versions.popleft().discard()

    return upsert_batch
