"""Test helpers for comparing query results and inspecting or managing the Spark session."""

import contextlib
import io
import uuid

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.queries.sql import build_standalone_sql
from wardlens.sources.dataset import SCHEMAS, table_path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return conn.sql(build_standalone_sql(query_name)).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-7,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def cell_match_mask(cell, pdf: pd.DataFrame) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy both conditions of a model cell."""
    mask = np.ones(len(pdf), dtype=bool)
    for feature, condition_type, low, high, category in (cell[2:7], cell[7:12]):
        if feature is None:
            continue
        values = pdf[feature]
        if condition_type == "range":
            mask &= (values >= (-np.inf if low is None else low)) & (
                values < (np.inf if high is None else high)
            )
        else:
            mask &= {"missing": values.isna(), "equal": values == category}.get(
                condition_type, False
            )
    return np.asarray(mask)


def reference_contributions(
    cells, pdf: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the contribution and the number of matching cells for each row and term."""
    scores, match_counts = {}, {}
    for cell in cells:
        mask = cell_match_mask(cell, pdf)
        scores[cell.term] = scores.get(cell.term, 0) + mask * cell.score
        match_counts[cell.term] = match_counts.get(cell.term, 0) + mask
    return pd.DataFrame(scores), pd.DataFrame(match_counts)


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict):
    """Temporarily apply ``settings`` to the Spark session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unregister_tables(spark: SparkSession, *databases: str) -> None:
    """Drop the databases' catalog entries but keep their files, simulating a new session without a metastore."""
    for database in filter(spark.catalog.databaseExists, databases):
        for object_type in ("VIEW", "TABLE"):
            for _, name, is_temporary in spark.sql(
                f"SHOW {object_type}S IN {database}"
            ).collect():
                if not is_temporary:
                    spark.sql(f"DROP {object_type} {database}.{name}")


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextlib.contextmanager
def counting_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
