"""Test the projection-based nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tests.llm.made_up import with_conflicting_columns
from tests.support import collect_sorted_rows
from wardlens.llm.neighbours import nearest_neighbours
from wardlens.llm.projected_search import ProjectedIndex, chi_square_quantile


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize(
    "probability, degrees, expected",
    [(0.95, 1, 3.8415), (0.95, 12, 21.0261), (0.5, 7, 6.3458)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, expected):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("shard", [900, 150])
def test_recall_across_shards_rounds_and_blocks_with_varying_norms(spark, shard):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.5, (3000, 1))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), k=10, shard_vectors=shard, block_queries=60
    )
    result = result.toPandas().sort_values(["query_id", "rank"])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert list(result["rank"]) == [*range(1, 11)] * 150
    np.testing.assert_allclose(
        result["score"], scores[result["query_id"], result["vec_id"]], rtol=1e-12
    )
    assert result.groupby("query_id")["score"].is_monotonic_decreasing.all()
    assert (
        result["score"] >= np.sort(scores)[result["query_id"], -10] - 1e-9
    ).mean() >= 0.95


def test_results_are_independent_of_query_block_size(spark):
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(11).normal(size=(1100, 8)).tolist())
    )
    single_block_df, multi_block_df = (
        nearest_neighbours(df, df, k=3, shard_vectors=100, block_queries=size)
        for size in (1100, 400)
    )
    assert collect_sorted_rows(single_block_df) == collect_sorted_rows(multi_block_df)


def test_verifies_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(10)
    vectors = np.repeat(rng.normal(size=(50, 64)), 100, axis=0) + rng.normal(
        0, 0.2, (5000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(5000)
    top_k = ProjectedIndex(ids, vectors, 12, 0).search(
        ids[::100], vectors[::100], 5, chi_square_quantile(0.95, 12)
    )
    assert (top_k.ids // 100 == np.arange(50)[:, None]).all()
    assert top_k.n_verified < 0.03 * 50 * 5000


def test_score_threshold_from_earlier_shards_prunes_without_losing_better_matches():
    rng = np.random.default_rng(13)
    quantile = chi_square_quantile(0.95, 12)
    vectors = np.tile(rng.normal(size=(1000, 64)), (14, 1)) + rng.normal(
        0, 0.2, (14_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:50]
    earlier_shards = vectors[1000:12_000]
    shard = vectors[12_000:]
    thresholds = np.sort(queries @ earlier_shards.T)[:, -10]
    index = ProjectedIndex(np.arange(12_000, 14_000), shard, 12, 0)
    baseline, pruned = (
        index.search(np.arange(50), queries, 10, quantile, min_score)
        for min_score in (-np.inf, thresholds)
    )
    assert pruned.n_verified < baseline.n_verified / 20
    assert (
        (pruned.scores >= thresholds[:, None]).sum()
        == (queries @ shard.T >= thresholds[:, None]).sum()
        > 50
    )


def test_uniform_vectors_need_fewer_dot_products_than_brute_force():
    class ReadCountingArray(np.ndarray):
        """An array that counts rows read through ``take`` and disables indexing and ufuncs."""

        def take(self, indices, axis):
            read_counts.append(len(indices))
            return vectors[indices]

        __getitem__ = __array_ufunc__ = None

    vectors, ids, read_counts = (
        np.random.default_rng(12).normal(size=(2000, 64)),
        np.arange(2000),
        [],
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(ids, vectors, 12, 0)
    index.vectors = vectors.view(ReadCountingArray)
    top_k = index.search(ids[::20], vectors[::20], 20, chi_square_quantile(0.95, 12))
    assert sum(read_counts) == top_k.n_verified < 0.85 * 100 * 2000
    assert (
        top_k.scores >= np.sort(vectors[::20] @ vectors.T)[:, -21, None] - 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize("shard", [300, 70])
def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, shard):
    df = make_embeddings_df(
        spark, ((vec_id, [0.1, -0.7, 0.3]) for vec_id in range(700))
    )
    result = nearest_neighbours(
        df, df.where("vec_id IN (1, 500)"), k=3, shard_vectors=shard
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [0, 2, 3, 0, 1, 2]


def test_handles_invalid_and_duplicate_rows_with_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (2, [-3.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (4, [1.0] * 5000),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
        ),
        "query_id",
    )
    result = nearest_neighbours(df, df.where("NOT vec_id <=> 2 AND NOT vec_id <=> 3"))
    assert collect_sorted_rows(result) == [(1, 1, 3, 2.0), (1, 2, 2, -3.0)]
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_handles_empty_inputs(spark):
    df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in ((df, empty_df), (empty_df, df), (df, df))
    )
