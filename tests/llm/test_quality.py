"""Tests for quality signals, the rule cascade and the weak-label classifier. All low-quality text is synthetic."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col, length, lit, repeat, sha2

from fairweather.llm import cascade
from fairweather.llm.cascade import CascadeStep
from fairweather.llm.signals import BASE_SIGNALS, compute_text_signals
from fairweather.llm.weak_labels import (
    STANDARD_LABELLING_FUNCTIONS,
    LabelModel,
    QualityModel,
    quality_features,
    with_votes,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(9)),
    lambda text: "\n".join([text.splitlines()[0]] * 6),
)


def make_mixed_quality_corpus(seeds):
    """Generate texts keyed by seed, corrupting those whose seed is a multiple of four."""
    return {
        n: (
            generate_text(n, 40 + n % 90)
            if n % 4
            else TEXT_CORRUPTIONS[n // 4 % 5](generate_text(n, 40 + n % 90))
        )
        for n in seeds
    }


def test_base_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a",
        "é😀",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "|",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(60)]
    signals = compute_text_signals()
    signals_df = documents(spark, enumerate(texts)).select(
        "doc_id", *(getattr(signals, name) for name in BASE_SIGNALS)
    )
    assert_rows_equal(
        signals_df,
        [(n, *brute_force.compute_base_signals(text)) for n, text in enumerate(texts)],
    )


def test_additional_signals_match_expected_counts(spark):
    docs = documents(spark, {1: "Été so so so good!! \r\n\n| 42 OK\nthe end."})
    row = docs.withColumns(vars(compute_text_signals())).first()
    assert (
        row.n_lines,
        row.n_finished_lines,
        row.n_stutters,
        row.n_distinct_words,
    ) == (3, 2, 2, 8)
    assert (
        row.n_bare_marks,
        row.n_non_letters,
        row.n_capitals,
        row.n_exclamations,
    ) == (1, 6, 3, 2)


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    seconds_by_rule = {
        "cheap": 1.0,
        "twin": 1.5,
        "dear": 10.0,
        "rare": 1.0,
        "idle": 0.5,
    }
    outcome_counts = {
        frozenset(): 15,
        frozenset({"cheap", "twin"}): 30,
        frozenset({"dear"}): 45,
        frozenset({"rare"}): 10,
    }
    steps = cascade.order_rules(seconds_by_rule, outcome_counts)
    assert [step.name for step in steps] == ["cheap", "rare", "dear", "idle", "twin"]
    assert [step.rejects for step in steps] == pytest.approx([0.3, 1 / 7, 0.75, 0, 0])


def test_plan_cascade_orders_expensive_rule_last(spark):
    docs = documents(spark, {n: generate_text(n, 100) for n in range(200)})
    slow_rule = sha2(repeat("text", 2000), 512).isin("", "0") | (col("doc_id") % 2 == 0)
    steps = cascade.plan_cascade(
        docs, {"a slow one": slow_rule, "quick": col("doc_id") % 2 == 1}
    )
    assert [(step.name, step.rejects) for step in steps] == [
        ("quick", 0.5),
        ("a slow one", 1.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    is_short = length("text") < 3
    rules = {
        "short": is_short,
        "touchy": assert_true(~is_short).isNotNull(),
        "unsure": lit(None).cast("boolean"),
    }
    rejected_by = cascade.first_rejecting_rule(
        rules, [CascadeStep(name, 1, 0) for name in rules]
    )
    assert_rows_equal(
        documents(spark, {1: "a", 2: "long"}).select("doc_id", rejected_by),
        [(1, "short"), (2, None)],
    )


def test_cascade_rejects_only_corrupted_text_without_python_udfs_or_shuffles(
    spark, capsys
):
    texts = make_mixed_quality_corpus(range(100))
    result_df = cascade.apply_rules(documents(spark, texts))
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(n, n % 4 > 0) for n in texts]
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def make_boundary_texts():
    """Yield incremental variations of a 60-word text that reach and just exceed each rule's threshold."""
    words = ["".join(letters) for letters in product("abcé", repeat=3)][:60]
    lines = [" ".join(words[:40]), *words[40:45]]
    for n in range(1, 61):
        yield from map(
            " ".join,
            (
                words[:n],
                [*words, *words[:n]],
                [*words[:54], *words[: n // 2]],
                [*words, "#" * n],
            ),
        )
        yield "\n".join([*lines, *(lines[1 + i % 5] for i in range(n % 9))])
        for transform in (
            str.upper,
            "{}#".format,
            "{0} {0}".format,
            lambda word: str(100 + words.index(word)),
        ):
            yield " ".join([*map(transform, words[:n]), *words[n:]])
        yield " ".join([*map(chr, range(0x4E00, 0x4E00 + n)), *words[n:]])
        yield " ".join([*words[1:], "x" * (1000 + n)])


def test_rules_match_brute_force_at_threshold_boundaries(spark):
    texts = list(make_boundary_texts())
    rules = cascade.standard_rules()
    docs = documents(spark, enumerate(texts))
    result_df = cascade.apply_rules(docs, sample=docs.limit(5)).select(
        "doc_id", "kept", *rules.values()
    )
    violations = list(map(brute_force.broken_rules, texts))
    assert_rows_equal(
        result_df,
        [
            (n, not names, *(name in names for name in rules))
            for n, names in enumerate(violations)
        ],
    )
    assert set().union(*violations) == set(rules)


def test_cascade_handles_edge_case_rows_and_empty_input(odd, empty):
    result_df = cascade.apply_rules(odd)
    assert_rows_equal(
        result_df.where("NOT kept").select("doc_id"),
        [(1,), (2,), (3,), (None,), (-(2**63),)],
    )
    assert_columns_preserved(odd, result_df, "kept", "rejected_by")
    assert cascade.apply_rules(empty).isEmpty()


def test_label_model_recovers_true_vote_rates():
    rng = np.random.default_rng(0)
    rates_if_good = np.array([0.02, 0.05, 0.3, 0.9, 0.8])
    rates_if_bad = np.array([0.7, 0.6, 0.3, 0.2, 0.4])
    is_good = rng.random((200_000, 1)) < 0.75
    fired = rng.random((len(is_good), 5)) < np.where(
        is_good, rates_if_good, rates_if_bad
    )
    votes, counts = np.unique(fired @ (1 << np.arange(5)), return_counts=True)
    model = LabelModel.estimate(
        votes, counts, says_good=[False, False, False, True, True]
    )
    assert [model.prior, *model.on_good, *model.on_bad] == pytest.approx(
        [0.75, *rates_if_good, *rates_if_bad], abs=0.01
    )
    # The third labelling function fires independently of the label, so its weight should be near zero.
    assert model.log_odds()[1][2] == pytest.approx(0, abs=0.05)


def test_label_model_matches_per_document_expectation_maximisation():
    rng = random.Random(0)
    says_good = [False, False, True]
    fired = [
        [
            rng.random() < rate
            for rate in ((0.05, 0.1, 0.9) if n % 4 else (0.7, 0.6, 0.3))
        ]
        for n in range(120)
    ]
    model = LabelModel.estimate(
        *np.unique(np.array(fired) @ [1, 2, 4], return_counts=True), says_good
    )
    assert [model.prior, *model.on_good, *model.on_bad] == pytest.approx(
        brute_force.fit_label_model(fired, says_good)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityModel.train(documents(spark, make_mixed_quality_corpus(range(600))))


def test_classifier_separates_corrupted_from_clean_held_out_text(spark, classifier):
    texts = make_mixed_quality_corpus(range(1000, 1200))
    assert_rows_equal(
        classifier.predict(documents(spark, texts)).select("doc_id", "kept"),
        [(n, n % 4 > 0) for n in texts],
    )
    assert classifier.accuracies["many_symbols"] > 0.9


def test_scores_match_reference_logistic_regression(spark, classifier):
    def reference_score(text):
        vector, (bad_weights, good_weights) = (
            quality_features(pa.array([text])),
            classifier.weights,
        )
        return 1 / (
            1
            + math.exp(
                sum(
                    x * (bad_weights[f] - good_weights[f])
                    for f, x in zip(vector.feature, vector.value)
                )
            )
        )

    texts = make_mixed_quality_corpus(range(1000, 1020))
    scored_df = classifier.predict(documents(spark, texts)).select("doc_id", "score")
    assert_rows_equal(
        scored_df, [(n, reference_score(text)) for n, text in texts.items()]
    )


def test_save_and_load_preserves_predictions(spark, classifier, tmp_path):
    classifier.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    held_out_df = documents(spark, make_mixed_quality_corpus(range(1000, 1020)))
    assert_rows_equal(
        loaded_model.predict(held_out_df), classifier.predict(held_out_df)
    )
    assert loaded_model.accuracies == classifier.accuracies


def test_single_sentence_gets_same_votes_as_long_text(spark):
    votes_df = with_votes(
        documents(
            spark, enumerate(["Yes.", generate_text(0, 7), generate_text(0, 300)])
        ),
        STANDARD_LABELLING_FUNCTIONS,
    )
    positive_votes_mask = sum(
        labelling_fn.says_good << bit
        for bit, labelling_fn in enumerate(STANDARD_LABELLING_FUNCTIONS)
    )
    assert_rows_equal(votes_df.select("votes"), [(positive_votes_mask,)] * 3)


def test_classifier_handles_edge_case_rows(odd, classifier):
    scored_df = classifier.predict(odd)
    assert_rows_equal(
        scored_df.where("score = 0 AND NOT kept").select("doc_id"),
        [(1,), (2,), (3,), (None,)],
    )
    assert scored_df.where("doc_id IN (4, 5, 6) AND kept").count() == 5
    assert_columns_preserved(odd, scored_df, "score", "kept")
    assert QualityModel.train(odd).predict(odd).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_ROWS)


def test_classifier_trained_on_empty_input_returns_neutral_scores(odd, empty):
    untrained_model = QualityModel.train(empty)
    assert untrained_model.predict(empty).isEmpty()
    assert_rows_equal(
        untrained_model.predict(odd).select("score", "kept").distinct(),
        [(0.0, False), (0.5, True)],
    )
