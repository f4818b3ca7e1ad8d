"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import ascii_lower, make_documents_df, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows
from wardlens.llm import bitmap_screen, jaccard_join
from wardlens.llm.components import connected_components
from wardlens.llm.jaccard_join import JaccardJoin
from wardlens.llm.shingles import PrefixFilterScheme
from wardlens.staging import materialize


def brute_force_jaccard_join(rows, shingle_words, threshold):
    shingles = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words, 0) + 1)
                if words
            }
        )
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, shingles), min_ids, degrees)
    )


def generate_near_duplicates(seed):
    """Generate texts by slightly editing earlier ones, producing transitive matches and many near misses."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(25)}" for _ in range(length)]
        for length in (1, 3, 8, 17, 33, 64, 70)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randrange(2)
        texts.append(words)
    rows = list(
        zip(
            rng.sample(range(-50, 500), len(texts)),
            (rng.choice(" \n").join(text) for text in texts),
        )
    )
    return rows + [
        (None, rows[5][1]),
        (None, "alone"),
        (600, None),
        (601, " "),
        (602, " "),
        rows[9],
        (rows[4][0], "x"),
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.65", "0.8", "0.85", "1"])
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(4)
    scheme = PrefixFilterScheme(Fraction(threshold), (3, 6))
    for _ in range(1500):
        union_size = int(rng.integers(1, 150))
        intersection_size = -(
            -union_size * scheme.threshold.numerator // scheme.threshold.denominator
        )
        tokens = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        # Tokens exclusive to one set are the rarest, which is the worst case for prefix filtering.
        frequencies = np.sort(rng.integers(rng.integers(2, 9), 10, union_size))
        exclusive = rng.permutation(union_size - intersection_size)
        split = rng.integers(0, len(exclusive) // 2 + 1)
        smaller, larger = (
            np.append(part, np.arange(len(exclusive), union_size))
            for part in (exclusive[:split], exclusive[split:])
        )
        index_signatures, _ = scheme.signatures(tokens[smaller], frequencies[smaller])
        assert set(index_signatures) & set().union(
            *scheme.signatures(tokens[larger], frequencies[larger])
        )


def test_components_match_brute_force_with_small_blocks_and_all_token_classes(
    spark, either_join
):
    rows = generate_near_duplicates(5)
    join = JaccardJoin(
        shingle_words=2, threshold=0.8, class_limits=(3, 12), block_shingles=1200
    )
    assert collect_sorted_rows(join.components(make_documents_df(spark, rows))) == [
        row[:3] for row in brute_force_jaccard_join(rows, 2, 0.8)
    ]


def test_salted_signatures_count_each_edge_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HOLDERS_PER_SALT", 2)
    rows = generate_near_duplicates(6)
    join = JaccardJoin(
        shingle_words=3, threshold=0.7, class_limits=(4, 10), block_shingles=2000
    )
    assert collect_sorted_rows(
        join.components(make_documents_df(spark, rows), count_links=True)
    ) == brute_force_jaccard_join(rows, 3, 0.7)


@pytest.mark.parametrize("count_links", [False, True])
def test_verifies_only_similar_pages_from_same_template(
    spark, monkeypatch, count_links
):
    rng, candidate_dfs = random.Random(7), []
    pages = [
        [f"w{i}" if i % 10 else f"v{i}-{rng.randrange(4)}" for i in range(300)]
        for _ in range(240)
    ]
    pages += [
        [*page[:150], *other[150:170], *page[170:]]
        for page, other in zip(pages[:20], pages[20:])
    ]
    rows = [(doc_id, " ".join(page)) for doc_id, page in enumerate(pages)]

    def bitmap_filter_spy(*args):
        candidate_dfs.append(materialize(bitmap_screen.screened_seats(*args)))
        assert candidate_dfs[-1].count() < len(rows)
        return candidate_dfs[-1]

    monkeypatch.setattr(jaccard_join, "screened_seats", bitmap_filter_spy)
    actual = collect_sorted_rows(
        JaccardJoin(4, 0.85, block_shingles=3000).components(
            make_documents_df(spark, rows), count_links
        )
    )
    assert candidate_dfs and actual == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(rows, 4, 0.85)
    ]
    assert len({row[2] for row in actual}) == 240


def test_bitmap_filter_has_no_false_negatives_across_sizes():
    rng = np.random.default_rng(8)
    tokens = rng.integers(2**64, size=400, dtype=np.uint64)
    token_sets = [tokens[rng.integers(5) : size] for size in range(5, 400, 3)]
    bitmaps = bitmap_screen.bitmaps(
        pa.array([token_set.tobytes() for token_set in token_sets])
    )
    members = pa.StructArray.from_arrays(
        [[len(token_set) for token_set in token_sets], bitmaps], ["size", "bitmap"]
    )
    is_similar = np.array(
        [
            [5 * len(set(a) & set(b)) >= 4 * len(set(a) | set(b)) for b in token_sets]
            for a in token_sets
        ]
    )
    for start in (0, 20, 80):
        is_candidate = bitmap_screen.may_be_similar(
            members[start:], members[start:], Fraction(4, 5)
        )
        assert (
            is_candidate >= is_similar[start:, start:]
        ).all() and not is_candidate.all()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    rows = [
        (1, make_text(0, 23)),
        (2, make_text(0, 20)),
        (3, make_text(100, 123)),
        (4, make_text(100, 119)),
    ]
    rows += [
        (5, make_text(1000, 301_000)),
        (6, make_text(21_000, 321_000)),
        (7, make_text(1000, 201_000)),
    ]
    result = JaccardJoin(4, 0.85).components(make_documents_df(spark, rows))
    assert [row[2] for row in collect_sorted_rows(result)] == [1, 1, 3, 4, 5, 5, 7]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    expected = [
        (None, "alone"),
        (1, "a b"),
        (1, "other"),
        (4, None),
        (5, ""),
        (5, ""),
        (6, "twice"),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [*expected, (2, "A  b"), (None, "a b"), (6, "twice")]),
        "n_shingles",
    )
    result = JaccardJoin().drop_near_copies(df)
    assert result.columns == df.columns
    assert collect_sorted_rows(result, "doc_id", "text", "text_hash") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).isEmpty()


def test_long_chain_and_star_form_two_components(spark):
    edges = (
        spark.range(300)
        .selectExpr("id AS a", "id + 1 AS b")
        .union(spark.range(900, 999).selectExpr("id", "999"))
    )
    assert collect_sorted_rows(
        connected_components(edges).groupBy("component").count(), "count"
    ) == [(100,), (301,)]


def test_bitmap_filter_runs_on_large_group_despite_low_average_pairs_per_block(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(9), []
    # Synthetic pages from one template, plus near-duplicates of some of them.
    pages = [
        [f"w{i}" if i % 10 else f"v{i}-{rng.randrange(4)}" for i in range(300)]
        for _ in range(240)
    ]
    rows = list(
        enumerate(" ".join(page) for page in pages + [page[:-3] for page in pages[:15]])
    )

    def bitmap_filter_spy(*args):
        candidates_df = bitmap_screen.screened_seats(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(jaccard_join, "screened_seats", bitmap_filter_spy)
    monkeypatch.setattr(jaccard_join, "PAIRS_WORTH_SCREENING", len(rows))
    actual = collect_sorted_rows(
        JaccardJoin(4, 0.85, block_shingles=3000).components(
            make_documents_df(spark, rows)
        )
    )
    assert actual == [row[:3] for row in brute_force_jaccard_join(rows, 4, 0.85)]
    assert candidate_counts and candidate_counts[0] < len(rows)


def test_small_set_does_not_reduce_bitmap_selectivity_for_large_sets():
    rng = np.random.default_rng(10)
    token_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (3, 300, 300, 300)
    ]
    bitmaps = bitmap_screen.bitmaps(
        pa.array([token_set.tobytes() for token_set in token_sets])
    )
    members = pa.StructArray.from_arrays(
        [[len(token_set) for token_set in token_sets], bitmaps], ["size", "bitmap"]
    )
    assert (
        bitmap_screen.may_be_similar(members, members, Fraction(4, 5))
        == np.eye(4, dtype=bool)
    ).all()
