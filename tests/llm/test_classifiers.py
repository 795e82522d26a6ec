"""Test n-gram counting, and the quality and language classifiers on held-out documents and edge cases."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tunemesh.llm import jobs, ngrams
from tunemesh.llm.language import LanguageModel, LanguageSettings
from tunemesh.llm.quality import QualityModel, QualitySettings, ftrl_step
from tunemesh.llm.ragged import RaggedArray
from tunemesh.workspace import literal_table

# Synthetic languages. The last one uses two scripts.
ALPHABETS = {"aa": ["aeioklmn"], "bb": ["aeiorstu"], "cc": ["aeioxyzw", "бвгдежзи"]}


def generate_spam(seed: int) -> str:
    """Generate synthetic spam: uppercase words with exclamation marks, or a single repeated word."""
    return (
        generate_text(seed, 40).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 40
    )


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def rated(spark):
    texts = [
        generate_spam(seed) if seed % 3 == 0 else generate_text(seed, 40)
        for seed in range(240)
    ]
    return documents(spark, texts), labels(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(240)]
    )


@pytest.fixture(scope="module")
def quality_model(rated):
    return QualityModel.fit(*rated)


@pytest.fixture(scope="module")
def written(spark):
    rows = [
        (
            3 * seed + lang_index,
            generate_text(
                3 * seed + lang_index, 5 + seed * 3, scripts[seed % len(scripts)]
            ),
            lang,
        )
        for lang_index, (lang, scripts) in enumerate(ALPHABETS.items())
        for seed in range(60)
    ]
    return documents(
        spark,
        [*rows, (900, None, "zz"), (901, "123", "zz"), (None, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def language_model(written):
    return LanguageModel.fit(with_conflicting_columns(written))


@pytest.mark.parametrize("window", [3, 1000])
def test_ngram_counts_match_naive_count(monkeypatch, window):
    monkeypatch.setattr(ngrams, "PORTION_SIZE", window)
    rows = [[], [7], [7, 8, 7, 8, 7, 9, 9, 9, 9], [], [8, 7], [1, 2, 3, 4]]
    features, counts = ngrams.ngram_counts(
        RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.uint32()))), (1, 3), 20
    )
    for row, actual in zip(rows, features.with_values(counts), strict=True):
        expected = Counter(
            tuple(row[start : start + n])
            for n in (1, 3)
            for start in range(len(row) - n + 1)
        )
        assert sorted(actual) == sorted(expected.values())


def test_ftrl_step_matches_published_update_rule():
    settings = QualitySettings(learning_rate=0.5, smoothing=1.0, l1=0.1, l2=0.2)
    state = np.array([[-1.1, 0.05, 9.0], [4.0, 1.0, 9.0]])
    ftrl_step(state, np.array([0, 1]), np.array([2.0, 1.0]), 0, settings)
    weight = (1.1 - 0.1) / ((1 + 2) / 0.5 + 0.2)
    error = 1 / (1 + math.exp(-2 * weight))
    z = -1.1 + 2 * error - (math.sqrt(4 + 4 * error**2) - 2) / 0.5 * weight
    assert state == pytest.approx(
        np.array([[z, 0.05 + error, 9], [4 + 4 * error**2, 1 + error**2, 9]])
    )


def test_quality_model_generalizes_to_unseen_words_and_scores_full_text(
    spark, quality_model
):
    text_with_spam_suffix = generate_text(1, 500) + " BUY!! NOW!! CHEAP!!" * 100_000
    scored = quality_model.score(
        documents(
            spark,
            [
                generate_text(999, 40),
                generate_spam(1000),
                generate_spam(1001),
                text_with_spam_suffix,
            ],
        )
    ).collect()
    assert [row.score >= jobs.MIN_QUALITY for row in scored] == [
        True,
        False,
        False,
        False,
    ]


def test_training_is_independent_of_partitioning_and_invalid_labels(
    spark, rated, quality_model
):
    docs, labels_df = rated
    noisy_labels_df = labels_df.union(labels_df).union(
        labels(spark, [(1, None), (2, 7), (None, 0), (5000, 0)])
    )
    retrained_model = QualityModel.fit(
        with_conflicting_columns(docs.union(docs).repartition(5)), noisy_labels_df
    )
    assert np.array_equal(retrained_model.weights, quality_model.weights)


def test_training_sample_is_limited_to_max_examples(rated):
    docs, labels_df = rated
    capped_model = QualityModel.fit(
        docs, labels_df, QualitySettings(max_examples=10, epochs=1)
    )
    subset_model = QualityModel.fit(
        docs, labels_df.orderBy(xxhash64("doc_id")).limit(10), QualitySettings(epochs=1)
    )
    assert capped_model.weights.any() and np.array_equal(
        capped_model.weights, subset_model.weights
    )


def test_quality_model_handles_edge_case_rows(spark, quality_model, tmp_path, capsys):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    scores = [row.score for row in quality_model.score(docs).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] == scores[-2]
    assert scores[:3] == pytest.approx(
        [1 / (1 + math.exp(-quality_model.weights[-1]))] * 3
    )
    assert "Exchange" not in get_query_plan(quality_model.score(docs), capsys)
    quality_model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        QualityModel.load(spark, str(tmp_path / "model")).score(docs),
        quality_model.score(docs),
    )


def test_quality_score_is_one_half_without_training_data(spark):
    model = QualityModel.fit(documents(spark, []), labels(spark, []))
    assert {
        row.score for row in model.score(documents(spark, EDGE_CASE_TEXTS)).collect()
    } == {0.5}
    assert model.score(documents(spark, [])).collect() == []


def test_quality_accuracy_on_held_out_sample_data(spark, sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = jobs.quality_scores(spark, sample).collect()
    assert len(rows) == len(read_sample_rows(sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_identifies_languages_in_each_script(spark, language_model):
    texts = [
        (lang, generate_text(7000, 30, script).upper())
        for lang, scripts in ALPHABETS.items()
        for script in scripts
    ]
    texts.append(
        (
            "bb",
            generate_text(1, 300, ALPHABETS["aa"][0])
            + f" {generate_text(2, 3000, ALPHABETS['bb'][0])}" * 100,
        )
    )
    predictions = language_model.identify(
        documents(spark, [text for _, text in texts])
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in texts
    ]


def test_multiple_centroids_fit_two_scripts_better_than_single_centroid(
    spark, written, language_model
):
    docs = documents(spark, [generate_text(7000, 200, ALPHABETS["cc"][1])])
    single_centroid_model = LanguageModel.fit(
        written, LanguageSettings(centroids=1, iterations=0)
    )
    assert (
        language_model.identify(docs).first().score
        > single_centroid_model.identify(docs).first().score + 0.15
    )


def test_unknown_languages_are_rejected_by_distance(spark, language_model):
    predictions = language_model.identify(
        documents(
            spark, [generate_text(1, 80, "αβγδεζηθ"), generate_text(2, 80, "bcdfghjp")]
        )
    ).collect()
    assert all(row.rejected and row.lang_pred in ALPHABETS for row in predictions)


def test_language_model_handles_edge_case_rows(spark, language_model, tmp_path, capsys):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    predictions_df = language_model.identify(docs)
    assert language_model.languages.tolist() == list(ALPHABETS)
    for row in predictions_df.collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    plan = get_query_plan(predictions_df, capsys)
    assert "Exchange" not in plan and plan.count("mapped(") == 1
    language_model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        LanguageModel.load(spark, str(tmp_path / "model")).identify(docs),
        predictions_df,
    )


def test_centroids_do_not_depend_on_partitioning(written, language_model):
    assert np.array_equal(
        LanguageModel.fit(written.repartition(7)).centroids, language_model.centroids
    )


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = LanguageModel.fit(documents(spark, []))
    predictions_df = model.identify(documents(spark, ["words", "123"])).select(
        "lang_pred", "score", "rejected"
    )
    assert predictions_df.collect() == [("und", 0, False), ("und", 0, True)]
    assert model.identify(documents(spark, [])).collect() == []


def test_language_accuracy_on_held_out_sample_data(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(sample, "labels") if row["quality"]
    }
    rows = jobs.document_languages(spark, sample).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert (
        np.mean([row.rejected for row in rows if row.doc_id in high_quality_ids]) < 0.01
    )


def test_centroid_partial_sum_count_does_not_grow_with_parallelism(
    spark, written, monkeypatch
):
    original_map_in_arrow = type(written).mapInArrow
    partial_sum_counts = []
    models = []

    def spy_map_in_arrow(df, func, schema):
        mapped_df = original_map_in_arrow(df, func, schema)
        if "cell" in mapped_df.columns:
            partial_sum_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(written), "mapInArrow", spy_map_in_arrow)
    for parallelism in (2, 31):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        models.append(LanguageModel.fit(written, LanguageSettings(iterations=0)))
    assert partial_sum_counts[0] == partial_sum_counts[1]
    np.testing.assert_array_equal(models[0].centroids, models[1].centroids)
