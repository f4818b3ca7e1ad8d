"""Test the toxicity model's accuracy on held-out rows. The insults in these texts are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.made_up import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from wardlens.llm import toxicity
from wardlens.llm.boosted_trees import fit_trees, isotonic_curve
from wardlens.llm.texts import TextBlock
from wardlens.llm.toxicity import fit_toxicity_model
from wardlens.llm.toxicity_features import PASSAGE_WORDS, Lexicon, NormalizedWords


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def generate_text(rng, is_toxic):
    words = generate_prose(rng, rng.randrange(30, 120)).split()
    for _ in range(3 * is_toxic):
        words.insert(
            rng.randrange(len(words)), "grobnik" + "".join(rng.choices("abcdefgh", k=3))
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    return make_documents_df(
        spark, [(doc_id, generate_text(rng, doc_id % 6 == 0)) for doc_id in range(900)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    noisy_labels_df = labels(
        spark, [*label_rows, *label_rows[:9], (0, 0), (None, 1), (700, None), (5000, 1)]
    )
    return fit_toxicity_model(
        with_conflicting_columns(corpus.union(corpus.filter("doc_id < 9"))),
        noisy_labels_df,
        max_training_rows=500,
    )


def test_detects_unseen_variants_of_learned_stem(corpus, model):
    held_out_df = model.score(corpus.filter("doc_id >= 600"))
    assert held_out_df.filter("(toxicity >= 0.5) != (doc_id % 6 = 0)").count() <= 2
    assert "Exchange" not in get_query_plan(held_out_df)


def test_handles_null_empty_long_and_duplicate_rows_and_conflicting_columns(
    spark, model
):
    rng = random.Random(12)
    rows = [
        (1, None),
        (2, ""),
        (None, "Fine."),
        (None, "Fine."),
        (3, generate_prose(rng, 300_000)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (4, generate_text(rng, True) * 5000)]),
        "toxicity",
    )
    assert model.score(documents_df).columns == documents_df.columns
    assert model.score(documents_df).filter("toxicity BETWEEN 0 AND 1").count() == 6
    assert collect_sorted_rows(
        model.drop_toxic(documents_df), "doc_id", "toxicity"
    ) == [(n, "mine") for n in (None, None, 1, 2, 3)]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_duplicate_training_texts_do_not_change_lexicon(spark, corpus):
    text = generate_text(random.Random(14), True) + " harmless closing words"
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]

    def fit_lexicon_weights(n_copies):
        duplicate_ids = range(1000, 1000 + n_copies)
        documents_df = corpus.union(
            make_documents_df(spark, [(doc_id, text) for doc_id in duplicate_ids])
        )
        lexicon = fit_toxicity_model(
            documents_df,
            labels(spark, label_rows + [(doc_id, 1) for doc_id in duplicate_ids]),
        ).lexicon
        return dict(zip(lexicon.terms, lexicon.weights))

    assert fit_lexicon_weights(150) == fit_lexicon_weights(1)


def test_training_deduplication_keeps_distinct_texts_with_shared_footer(
    spark, monkeypatch
):
    rng, training_sizes = random.Random(15), []
    footer = generate_prose(rng, 60)
    texts = [f"{generate_prose(rng, 50)} {footer}" for _ in range(1000)]
    texts += [texts[3]] * 20 + [
        f"{generate_prose(random.Random(16), 400)} {suffix}"
        for suffix in ("one", "two", "three")
    ]
    monkeypatch.setattr(
        toxicity,
        "fit_calibrated_trees",
        lambda rows, *_: training_sizes.append(len(rows)),
    )
    fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)),
        labels(spark, ((doc_id, 0) for doc_id in range(len(texts)))),
    )
    assert training_sizes == [1001]


def test_detects_toxic_passage_in_long_clean_text(spark, model):
    rng = random.Random(17)
    texts = [
        f"{generate_prose(rng, 2000)} {generate_text(rng, doc_id % 2)} {generate_prose(rng, 3000)}"
        for doc_id in range(100)
    ]
    flagged = collect_sorted_rows(
        model.score(make_documents_df(spark, enumerate(texts))).filter(
            "toxicity >= 0.5"
        ),
        "doc_id",
    )
    assert len(flagged) >= 45 and all(doc_id % 2 for (doc_id,) in flagged)


def test_score_equal_to_threshold_is_toxic(spark, model):
    documents_df = make_documents_df(spark, [(1, "Some words.")])
    assert model.drop_toxic(
        documents_df, threshold=model.score(documents_df).first().toxicity
    ).isEmpty()


def test_densities_match_sliding_window_reference():
    rng = random.Random(18)
    texts = [
        rng.choices(["idiot", "fine"], [1, 30], k=rng.randrange(1, 900))
        for _ in range(60)
    ]
    block = TextBlock.of([" ".join(words).encode() for words in texts])
    densities = NormalizedWords(block).features(
        Lexicon(np.array([], np.uint64), np.array([]))
    )[:, 0]
    peaks = [
        max(
            words[start : start + PASSAGE_WORDS].count("idiot")
            for start in range(len(words))
        )
        for words in texts
    ]
    assert list(densities) == [
        peak / min(len(words), PASSAGE_WORDS) for peak, words in zip(peaks, texts)
    ]


def test_scores_match_reference_tree_traversal(corpus, model):
    trees = model.classifier.trees
    calibration_curve = (model.classifier.knots, model.classifier.probabilities)
    for _, text, score in model.score(corpus.filter("doc_id >= 870")).collect():
        (features,), margin = (
            NormalizedWords(TextBlock.of([text.encode()])).features(model.lexicon),
            trees.base,
        )
        for split_features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if features[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(split_features)]
        assert score == pytest.approx(np.interp(margin, *calibration_curve))


def test_fit_does_not_depend_on_partitioning(spark, corpus):
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 6 == 0 or doc_id % 31 == 0)) for doc_id in range(200)],
    )
    first_df, second_df = (
        fit_toxicity_model(corpus.repartition(n_partitions), labels_df).score(corpus)
        for n_partitions in (1, 5)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


@pytest.mark.parametrize(
    "known, score", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, known, score):
    documents_df = make_documents_df(spark, [(1, None), (2, "text")])
    assert (
        collect_sorted_rows(
            fit_toxicity_model(documents_df, labels(spark, known)).score(documents_df),
            "toxicity",
        )
        == [(score,)] * 2
    )


def test_obfuscated_insults_are_counted_and_targeting_requires_nearby_pronoun():
    texts = [b"You 1d10t", b"you a b c d e STUP!D", b"a$$hole$$$", b"you"]
    features = NormalizedWords(TextBlock.of(texts)).features(
        Lexicon(np.array([], np.uint64), np.array([]))
    )
    n_words, insult_density, targeted_density = features[:, [-1, 0, 5]].T.tolist()
    assert (n_words, insult_density, targeted_density) == (
        [2, 7, 1, 1],
        [1 / 2, 1 / 7, 1, 0],
        [1 / 2, 0, 0, 0],
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(13).random((3000, 3))
    targets = (features[:, 0] > 0.3) & (features[:, 1] < 0.6)
    trees = fit_trees(
        features[:2000],
        targets[:2000].astype(int),
        n_trees=30,
        depth=2,
        learning_rate=0.3,
    )
    assert ((trees.margins(features[2000:]) > 0) == targets[2000:]).mean() > 0.97


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = isotonic_curve(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1])
    )
    assert (knots.tolist(), probabilities.tolist()) == (
        [1, 2, 3, 4],
        [0, 1 / 3, 1 / 3, 1],
    )
