"""Test hard-negative mining against brute force, and its score bounds against exact scores."""

import math

import numpy as np
import pytest

from tests.llm.made_up import with_conflicting_columns
from tests.support import sort_rows, get_query_plan, collect_sorted_rows
from wardlens.llm import angular_search, hard_negatives
from wardlens.llm.angular_search import (
    SCORE_LIMIT,
    AngularCoordinates,
    LabelledVectors,
    WindowSearch,
    index_cells,
    score_bounds,
)
from wardlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triplets(rows, is_anchor, n_positives=5, n_negatives=3):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = max(
                valid_by_id.get(vec_id, ([], "")),
                ([math.floor(256 * x) for x in vector], label),
            )
    triplets = []
    for anchor in filter(is_anchor, valid_by_id):
        anchor_vector, anchor_label = valid_by_id[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                candidate,
                label == anchor_label,
            )
            for candidate, (vector, label) in valid_by_id.items()
            if candidate != anchor and len(vector) == len(anchor_vector)
        )
        for positive, score in [
            (candidate, -negated_score)
            for negated_score, candidate, same_label in ranked
            if same_label
        ][:n_positives]:
            negatives = [
                (n, -negated_score)
                for negated_score, n, same_label in ranked
                if not same_label and 50 * score <= -100 * negated_score <= 95 * score
            ]
            triplets += [
                (anchor, positive, rank, n, score, s)
                for rank, (n, s) in enumerate(negatives[:n_negatives], 1)
            ]
    return sort_rows(triplets)


def generate_clustered_vectors(n_rows, dim, spread, n_clusters=30):
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=n_rows)]
    return (centres + spread * rng.normal(size=centres.shape)) * rng.uniform(
        0.6, 1, (n_rows, 1)
    )


def make_labelled_vectors(vectors):
    ids = np.arange(len(vectors))
    return LabelledVectors.of(ids, ids % 7, np.floor(vectors).astype(np.int32))


@pytest.mark.parametrize(
    ("length", "spread", "shard_values"),
    [(2, 0.05, 1 << 22), (12, 0.2, 5000), (40, 9, 20_000)],
)
def test_matches_brute_force(spark, monkeypatch, length, spread, shard_values):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    vectors = generate_clustered_vectors(450, length, spread)
    vectors[::3] = vectors[0]
    rows = [
        (i - 50, vector, "aabcd"[i % 5]) for i, vector in enumerate(vectors.tolist())
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    result = mine_hard_negatives(
        df, df.filter("vec_id % 4 = 0"), shard_values=shard_values
    )
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)
    assert (
        collect_sorted_rows(result)
        == brute_force_triplets(rows, lambda vec_id: vec_id % 4 == 0)
        != []
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, [1.0, 0.0], "a")] * 2,
        (2, [100 / 256, 0.5], "a"),
        (2, [-1.0, 0.5], "b"),
        *((vec_id, [vec_id / 256, 0.0], "b") for vec_id in (49, 50, 95, 96)),
        (3, [-1.0, 0.0], "a"),
        (4, [0.0, 0.0], "a"),
        (5, [0.0, 0.0], "c"),
        (6, [], "a"),
        (7, [], "a"),
        (8, [], "b"),
        (9, [0.3, 0.0, 0.0], "b"),
        (10, [0.3, None], "b"),
        (11, [0.3, math.nan], "b"),
        (12, [0.3, -math.inf], "b"),
        (13, None, "b"),
        (14, [0.3, 0.0], None),
        (None, [0.3, 0.0], "b"),
        *((20 + step, [8e6 - 7e5 * step + 1 / 256], "aab"[step]) for step in range(3)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "windows", "window", "anchor_id", "meeting"
    )
    actual = collect_sorted_rows(mine_hard_negatives(df, df))
    assert actual == brute_force_triplets(rows, lambda _: True)
    assert [row for row in actual if row[:2] == (1, 2)] == [
        (1, 2, 1, 95, 25600, 24320),
        (1, 2, 2, 50, 25600, 12800),
    ]
    assert (6, 7, 1, 8, 0, 0) in actual and max(row[4] for row in actual) > 2**53


def test_handles_empty_inputs_and_rejects_invalid_parameters(spark):
    df = spark.createDataFrame([(1, [1.0], "a"), (2, [1.0], "a")], SCHEMA)
    assert collect_sorted_rows(mine_hard_negatives(df.limit(0), df)) == []
    assert collect_sorted_rows(mine_hard_negatives(df, df.limit(0))) == []
    with pytest.raises(ValueError, match="percent_range"):
        mine_hard_negatives(df, df, percent_range=(95, 50))
    with pytest.raises(ValueError, match="smaller scale"):
        make_labelled_vectors(np.full((1, 2), 2.0**31 - 1))


@pytest.mark.parametrize("size", [3, 256, 1e8])
@pytest.mark.parametrize("length", [1, 2, 64])
def test_bounds_hold_for_parallel_opposite_and_zero_vectors(size, length):
    vectors = (
        generate_clustered_vectors(100, length, 1e-4, n_clusters=4)
        * size
        / math.sqrt(length)
    )
    rows = make_labelled_vectors(np.vstack([vectors, -vectors, 0 * vectors[:3]]))
    for cell in index_cells(rows, 16, 3):
        query_coords = AngularCoordinates(
            rows.angles_to(cell.directions)[:, None], rows.norms[:, None]
        )
        cell_coords = AngularCoordinates(cell.angles, cell.rows.norms)
        lower, upper = score_bounds(query_coords, cell_coords, cell_coords)
        scores = rows.vectors.astype(np.int64) @ cell.rows.vectors.T
        assert (lower <= scores).all() and (scores <= upper).all()
        lower, upper = angular_search.pair_bounds(
            AngularCoordinates(rows.angles_to(cell.directions), rows.norms), cell_coords
        )
        assert (lower <= scores).all() and (scores <= upper).all()


@pytest.mark.parametrize(("spread", "most_scored"), [(0.1, 0.15), (100, 1)])
def test_search_scores_pairs_at_most_once_and_prunes_clustered_data(
    spread, most_scored
):
    rows = make_labelled_vectors(32 * generate_clustered_vectors(12_000, 64, spread))
    anchors = rows.take(np.arange(0, 12_000, 50))
    cells = list(index_cells(rows, 128, 3))
    limit = np.full((len(anchors.ids), 1), SCORE_LIMIT)
    positive_search = WindowSearch(anchors, -limit, limit, 5, same_label=True)
    scores = positive_search.run(cells)[-1].reshape(-1, 5)
    negative_search = WindowSearch(
        anchors, (scores + 1) // 2, scores * 95 // 100, 3, same_label=False
    )
    assert len(negative_search.run(cells)[0]) == 15 * len(anchors.ids)
    assert (
        positive_search.n_scored
        <= most_scored * (anchors.labels[:, None] == rows.labels).sum()
    )
    assert negative_search.n_scored <= most_scored * len(anchors.ids) * len(rows.ids)


def test_cosines_are_computed_per_vector_not_per_pair(monkeypatch):
    rows = make_labelled_vectors(32 * generate_clustered_vectors(6000, 16, 0.3))
    anchors = rows.take(np.arange(0, 6000, 20))
    cells = list(index_cells(rows, 256, 3))
    original_cos, input_sizes = np.cos, []
    monkeypatch.setattr(
        np,
        "cos",
        lambda angles: input_sizes.append(angles.size) or original_cos(angles),
    )
    limit = np.full((len(anchors.ids), 1), SCORE_LIMIT)
    WindowSearch(anchors, -limit, limit, 5, same_label=True).run(cells)
    assert sum(input_sizes) <= 7 * len(anchors.ids) * len(cells) + 2 * 3 * len(rows.ids)


@pytest.mark.parametrize("same_label", [False, True])
def test_merges_only_scores_within_window(monkeypatch, same_label):
    rows = make_labelled_vectors(generate_clustered_vectors(3000, 64, 30))
    anchors = rows.take(np.arange(0, 3000, 30))
    cells = list(index_cells(rows, 256, 3))
    original_offer = WindowSearch._offer
    merged_scores = []
    monkeypatch.setattr(
        WindowSearch,
        "_offer",
        lambda *args: merged_scores.extend(args[-1]) or original_offer(*args),
    )
    lower_bounds = np.tile([5000, -5000], (len(anchors.ids), 1))
    WindowSearch(anchors, lower_bounds, lower_bounds + 500, 3, same_label).run(cells)
    assert merged_scores and all(
        5000 <= score <= 5500 or -5000 <= score <= -4500 for score in merged_scores
    )


def test_scores_frequent_labels_by_matmul_and_rare_labels_pairwise(monkeypatch):
    original_products = WindowSearch._products
    pair_counts = []
    monkeypatch.setattr(
        WindowSearch,
        "_products",
        lambda *args: pair_counts.append(len(args[-1])) or original_products(*args),
    )

    def measure_pairwise_fraction(n_labels):
        rows = make_labelled_vectors(generate_clustered_vectors(1000, 64, 30))._replace(
            labels=np.arange(1000) % n_labels
        )
        limit = np.full((1000, 1), SCORE_LIMIT)
        search = WindowSearch(rows, -limit, limit, 5, same_label=True)
        pair_counts.clear()
        search.run(list(index_cells(rows, 256, 3)))
        return sum(pair_counts) / search.n_scored

    assert measure_pairwise_fraction(4) < 0.1 and measure_pairwise_fraction(300) == 1


@pytest.mark.parametrize(
    ("same_label", "n_labels"), [(False, 7), (True, 2), (True, 20)]
)
@pytest.mark.parametrize("size", [2, 500, 1e5, 1e8])
def test_window_boundaries_and_ties_are_exact_across_score_magnitudes(
    size, same_label, n_labels
):
    vectors = np.random.default_rng(1).uniform(-size, size, (200, 32))
    vectors[::4], vectors[1] = vectors[0], 0
    rows = make_labelled_vectors(vectors)._replace(labels=np.arange(200) % n_labels)
    anchors = rows.take(np.arange(90))
    scores = anchors.vectors.astype(np.int64) @ rows.vectors.T
    tie = scores[:, 0]
    limit = np.full(90, SCORE_LIMIT)
    lower_bounds = np.column_stack([tie, tie + 1, -limit, tie])
    upper_bounds = np.column_stack([tie, limit, tie - 1, tie - 1])
    expected = []
    for anchor, window in np.ndindex(lower_bounds.shape):
        eligible = ((rows.labels == rows.labels[anchor]) == same_label) & (
            rows.ids != anchor
        )
        in_window = (
            eligible
            & (scores[anchor] >= lower_bounds[anchor, window])
            & (scores[anchor] <= upper_bounds[anchor, window])
        )
        top_k = sorted(zip(-scores[anchor, in_window], rows.ids[in_window]))[:3]
        expected += [
            (anchor, window, vec_id, -negated_score) for negated_score, vec_id in top_k
        ]
    actual = WindowSearch(anchors, lower_bounds, upper_bounds, 3, same_label).run(
        list(index_cells(rows, 64, 3))
    )
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize("component", ["float", "double"])
def test_invalid_vector_does_not_replace_valid_vector_with_same_id(spark, component):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), *[(3, [0.75, 0.0], "b")] * 2]
    rows += [
        (3, [0.875, value], "b") for value in (None, math.nan, math.inf, -math.inf)
    ]
    df = spark.createDataFrame(rows, SCHEMA.replace("double", component))
    assert collect_sorted_rows(mine_hard_negatives(df, df.filter("vec_id = 1"))) == [
        (1, 2, 1, 3, 65536, 49152)
    ]
