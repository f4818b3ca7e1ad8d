"""Batch appraisal of every sale using a saved model, without refitting or modifying it."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardlens.columns import PRICE, SALE_COLUMNS, WARD
from wardlens.filesystem import ClusterPath
from wardlens.model import explain
from wardlens.model.additive import AdditiveModel
from wardlens.operators.lookups import attach
from wardlens.plans import outlook, valuation
from wardlens.plans.features import Market
from wardlens.plans.forecast import Forecaster
from wardlens.sources.versions import VersionedFolder
from wardlens.staging import run_concurrently, temporary_stages


def load_price_model(spark: SparkSession, location: str) -> AdditiveModel:
    """Load the price model from a Parquet table of cells or a saved pipeline, using the latest version if versioned."""
    model_path = VersionedFolder(spark, location).current_location() or location
    if (ClusterPath(spark, model_path) / "stages").exists():
        return PipelineModel.load(model_path).stages[-1]
    return valuation.load_model(spark.read.parquet(model_path))


@temporary_stages()
def appraise(market: Market, model_location: str, output: str) -> DataFrame:
    """Write a new version of four tables under ``output`` and return ``appraisals``.

    ``appraisals`` has each sale's price, prediction, ``price_gap``, top contributing term, index in the last forecast
    year and its ward's rank by that index. ``ward_ranking`` has those ranks, ``term_importance`` has each term's mean
    absolute contribution, and ``contributions`` has each sale's price, prediction and per-term contributions.
    """
    spark = market.sales.sparkSession
    model = load_price_model(spark, model_location)
    scored_df = valuation.materialize_scored_sales(model, market)

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(
            VersionedFolder(spark, f"{output}/{name}").replace(df)
        )

    def build_appraisals() -> DataFrame:
        price_gap = (col(PRICE) - col("prediction")).alias("price_gap")
        score_struct = struct(
            PRICE, "prediction", price_gap, explain.top_term(model).alias("top")
        ).alias("findings")
        # Pass the scoring results through the forecast to avoid a join on sale ID.
        sales_df = scored_df.select(*SALE_COLUMNS, score_struct)
        forecast = Forecaster(
            replace(market, sales=sales_df), model, carried=["id", "findings"]
        ).recursive()
        ranking_df = publish_table("ward_ranking", outlook.final_ward_ranking(forecast))
        return attach(
            forecast.rows, ranking_df.select(WARD, "ward_rank"), [WARD]
        ).select(
            "id",
            WARD,
            *(f"findings.{name}" for name in (PRICE, "prediction", "price_gap")),
            *(
                col(f"findings.top.{name}").alias(f"top_{name}")
                for name in ("term", "contribution")
            ),
            outlook.final_index(forecast),
            "ward_rank",
        )

    return run_concurrently(
        spark,
        lambda: publish_table("appraisals", build_appraisals()),
        lambda: publish_table(
            "term_importance", explain.term_importance(model, scored_df)
        ),
        lambda: publish_table(
            "contributions",
            explain.contributions(model, scored_df, "id", PRICE, "prediction"),
        ),
    )[0]
