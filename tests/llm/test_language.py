import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fairweather.llm import features
from fairweather.llm.documents import DOCUMENTS_SCHEMA
from fairweather.llm.features import N_FEATURES, SparseRows
from fairweather.llm.ftrl import TrainingConfig, sample_training_examples, fit, softmax
from fairweather.llm.language import (
    LanguageModel,
    calibrate_temperature,
    count_char_ngrams,
    compute_idf,
)
from tests.llm import brute_force
from tests.llm.corpus import SYLLABLES, assert_columns_preserved, generate_text
from tests.support import assert_rows_equal, create_df

LANGUAGES = tuple(SYLLABLES)


def make_labelled_docs(spark, seeds):
    rows = [
        (n, generate_text(n, 3 + n % 40, LANGUAGES[n % 3]), LANGUAGES[n % 3], "", 0)
        for n in seeds
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(make_labelled_docs(spark, range(300)))


@pytest.mark.parametrize("chars_at_once", [7, 1000])
def test_ngrams_are_counted_per_text_regardless_of_batch_size(
    monkeypatch, chars_at_once
):
    monkeypatch.setattr(features, "_CHARS_AT_ONCE", chars_at_once)
    counts = count_char_ngrams(pa.array(["Abab, ÉTÉ 9", "", "да да да 😀"]))
    for row, text in enumerate([" abab  été   ", "  ", " да да да 😀 "]):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.value[counts.row == row]) == sorted(expected.values())


def test_document_frequencies_count_each_document_once(spark):
    idf = compute_idf(create_df(spark, "text string", [("zz zz",), ("y",), ("y",)]))
    # The space is the only n-gram that occurs in all three texts.
    assert sorted(
        set(idf[count_char_ngrams(pa.array(["zz"])).feature])
    ) == pytest.approx([1, np.log(4 / 2) + 1])


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3)) * 5
    labels = (softmax(logits / 2.5).cumsum(axis=1) < rng.random((len(logits), 1))).sum(
        axis=1
    )
    assert calibrate_temperature(logits, labels) == pytest.approx(2.5, rel=0.05)


def test_training_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    df = create_df(spark, "text string", [(str(min(n, 500)),) for n in range(2000)])
    config = TrainingConfig(max_examples=100)
    sample = sample_training_examples(df, config).collect()
    assert 80 < len({row.text for row in sample}) == len(sample) <= 100
    assert_rows_equal(sample_training_examples(df.repartition(7), config), sample)


def test_predicts_held_out_languages_from_text_column_only(spark, model):
    held_out_df = make_labelled_docs(spark, range(1000, 1300))
    rows = model.predict(held_out_df.selectExpr("text", "lang AS truth")).collect()
    assert all(row.lang_pred == row.truth for row in rows)
    assert 0.9 < np.mean([row.score for row in rows]) < 1


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    held_out_df = make_labelled_docs(spark, range(1000, 1030))
    assert_rows_equal(
        LanguageModel.load(spark, f"{tmp_path}/model").predict(held_out_df),
        model.predict(held_out_df),
    )
    with pytest.raises(FileNotFoundError, match="no complete language model"):
        LanguageModel.load(spark, str(tmp_path))


def test_l1_penalty_produces_sparse_weights(spark, model):
    sparse_model = LanguageModel.train(
        make_labelled_docs(spark, range(300)), TrainingConfig(l1=0.5)
    )
    assert 0 < len(sparse_model.weights.value) < len(model.weights.value) / 2


def test_weights_match_reference_ftrl(spark):
    def featurize(texts):
        counts = count_char_ngrams(texts)
        return counts.unit_length(counts.value)

    config = TrainingConfig(shards=2, epochs=2, batch_rows=3)
    texts = [generate_text(n, 4, LANGUAGES[n % 3]) for n in range(20)]
    rows = [(n % 2, n * 7 % 20 / 20, n % 3, text) for n, text in enumerate(texts)]
    sample_df = create_df(
        spark, "shard bigint, draw double, label int, text string", rows
    )
    examples_df = sample_df.selectExpr(
        "*", "transform(array(0, 1, 2), each -> double(each = label)) AS target"
    )
    fitted = fit(examples_df, featurize, 3, config)

    shards = [[], []]
    for shard, _, label, text in sorted(rows):
        vector = featurize(pa.array([text]))
        shards[shard].append(
            (dict(zip(vector.feature, vector.value, strict=True)), label)
        )
    weights = dict(
        zip(zip(fitted.row, fitted.feature, strict=True), fitted.value, strict=True)
    )
    assert weights == pytest.approx(brute_force.train_ftrl(shards, 3, config), abs=1e-5)


def test_model_stays_small_with_200_languages(spark):
    def make_text(language, seed):
        letters = random.Random(language).sample([*map(chr, range(0x4E00, 0x5000))], 8)
        return "".join(random.Random(seed).choices(letters, k=60))

    rows = [(n, make_text(n % 200, n), f"l{n % 200}", "", 0) for n in range(1000)]
    multilingual_model = LanguageModel.train(
        create_df(spark, DOCUMENTS_SCHEMA, rows[:800])
    )
    assert (
        len(multilingual_model.languages) == 200
        and len(multilingual_model.weights.value) < N_FEATURES
    )
    assert (
        multilingual_model.predict(create_df(spark, DOCUMENTS_SCHEMA, rows[800:]))
        .filter("lang = lang_pred")
        .count()
        > 190
    )


def test_rejects_unseen_script_even_with_only_two_languages(spark):
    bilingual_model = LanguageModel.train(
        make_labelled_docs(spark, range(90)).filter("lang != 'cc'")
    )
    mixed_script_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, f"{generate_text(0, 30)} {generate_text(0, 3, 'cc')}", "aa", "", 0)],
    )
    accepted_df = bilingual_model.accepted(
        make_labelled_docs(spark, range(1000, 1060)).union(mixed_script_df)
    )
    assert_rows_equal(accepted_df.groupBy("lang").count(), [("aa", 21), ("bb", 20)])


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=SparseRows.of(np.zeros((3, 1))))
    assert_rows_equal(
        zero_weight_model.predict(make_labelled_docs(spark, [2])).select(
            "lang_pred", "score"
        ),
        [("aa", 1 / 3)],
    )


def test_handles_edge_case_rows(odd, model):
    predictions_df = model.predict(odd)
    ids_without_letters = [(1,), (2,), (3,), (None,), (-(2**63),)]
    assert_rows_equal(
        predictions_df.filter("lang_pred = 'und' AND score = 0").select("doc_id"),
        ids_without_letters,
    )
    assert_columns_preserved(odd, predictions_df, "lang_pred", "score")
    assert model.accepted(odd).count() == 7
    filtered_df = model.accepted(odd, languages=["bb", "cc"])
    assert_rows_equal(filtered_df.select("doc_id"), [(4,), (None,)])
    assert_columns_preserved(odd, filtered_df)
    assert LanguageModel.train(odd).languages == LANGUAGES


def test_handles_empty_input_in_training_and_prediction(odd, empty, model):
    assert model.predict(empty).isEmpty()
    untrained_model = LanguageModel.train(empty)
    assert_rows_equal(
        untrained_model.predict(odd).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert (
        untrained_model.accepted(odd).count() == 7
        and untrained_model.accepted(odd, languages=["aa"]).isEmpty()
    )
