"""Test change point detection against a brute-force search over all segmentations."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from wardlens.operators.change_points import (
    TIE_TOLERANCE,
    find_optimal_boundaries,
    segment_by_change_points,
)


def enumerate_segmentations(start, length, min_size):
    yield [start, length]
    for boundary in range(start + min_size, length - min_size + 1):
        yield from (
            [start, *rest]
            for rest in enumerate_segmentations(boundary, length, min_size)
        )


def brute_force_segmentation(values, min_size):
    penalty = np.log(len(values)) * np.mean(np.diff(values) ** 2)
    costs = {
        tuple(boundaries): sum(
            len(segment) * segment.var()
            for segment in np.split(values, boundaries[1:-1])
        )
        + penalty * (len(boundaries) - 2)
        for boundaries in enumerate_segmentations(0, len(values), min_size)
    }
    min_cost = min(costs.values())
    return list(
        min(
            (
                boundaries
                for boundaries, cost in costs.items()
                if cost <= min_cost + TIE_TOLERANCE
            ),
            key=lambda boundaries: (len(boundaries), boundaries),
        )
    )


@pytest.mark.parametrize(
    ("length", "shortest"), [(8, 4), (9, 4), (17, 4), (11, 2), (7, 1)]
)
def test_boundaries_match_brute_force_including_ties(length, shortest):
    rng = np.random.default_rng(length)
    steps = np.cumsum(rng.random((60, length)) < 0.25, axis=1).astype(float)
    ramp = np.sign(np.arange(length) - length // 2)
    series = np.vstack(
        [steps, steps % 2, rng.normal(steps, 0.3), ramp, ramp * 1e-6, 0 * ramp + 0.1]
    )
    actual = [
        np.flatnonzero(mask).tolist()
        for mask in find_optimal_boundaries(series, shortest)
    ]
    assert actual == [brute_force_segmentation(values, shortest) for values in series]


def test_summarizes_segments_and_skips_short_series(spark):
    series = {
        "shifted": [1.0] * 5 + [None] + [3.0] * 6 + [2.0] * 4,
        None: [5.0] * 8,
        "short": [1.0] * 3 + [9.0] * 4,
    }
    points = [
        (name, 10 * index, value)
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    panel_df = spark.createDataFrame(points[::-1], "name string, at int, value double")
    assert collect_sorted_rows(
        segment_by_change_points(panel_df, ["name"], "at", "value")
    ) == [
        (None, 0, 70, 8, 5, None),
        ("shifted", 0, 40, 5, 1, None),
        ("shifted", 60, 110, 6, 3, 1),
        ("shifted", 120, 150, 4, 2, 3),
    ]
