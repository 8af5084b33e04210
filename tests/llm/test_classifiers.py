"""Test held-out accuracy of the quality and toxicity classifiers. Bad examples are synthetic."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from chartlake.llm import quality, queries, toxicity
from chartlake.llm.labels import get_training_labels, get_valid_labels
from chartlake.llm.tables import LABELS_SCHEMA
from chartlake.llm.text_signals import SIGNALS, text_signals
from chartlake.schemas import INT, LONG, DOUBLE, record
from tests.llm.corpora import (
    sort_rows,
    add_conflicting_columns,
    documents,
    read_input_columns,
    generate_text,
    table,
)
from tests.plans import capture_shuffle_bytes

EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, generate_text(902, 40_000)),
    (None, generate_text(903)),
]
EDGE_CASE_DOCS += [(904, generate_text(904)), (904, generate_text(904))]


def make_labels_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        table(spark, record(doc_id=LONG, mark=INT), rows)
    ).withColumn("label", col("mark"))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def holdout_confusion_counts(
    predictions_df, folder: str, label_col: str, threshold: float
) -> Counter:
    """Count each (label, prediction) pair among the held-out documents."""
    rows = predictions_df.collect()
    labels = dict(read_input_columns(folder, "labels", "doc_id", label_col))
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        read_input_columns(folder, "documents", "doc_id")
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= threshold,
        )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    return Counter((labels[row.doc_id], row.predicted) for row in holdout_rows)


def test_excludes_held_out_and_invalid_labels_from_training(spark):
    labels_df = table(spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(40)])
    expected = [(doc_id, 1) for doc_id in range(40) if not is_held_out(doc_id)]
    assert sort_rows(get_training_labels(labels_df, "quality")) == sort_rows(expected)
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    docs = documents(spark, [(doc_id, "") for doc_id in (None, 1, 1, 2, 3, 4, 5)])
    assert sort_rows(get_valid_labels(make_labels_df(spark, rows), docs)) == [
        (1, 1),
        (2, 0),
    ]


def test_text_signals_are_normalized_by_text_length(spark):
    docs = documents(spark, [(1, "Go go go GO! 42"), (2, None)])
    signals, null_signals = (
        row[0] for row in docs.select(text_signals(col("text"))).collect()
    )
    expected = {
        "capitals": 3 / 15,
        "digits": 2 / 15,
        "stutters": 2 / 5,
        "repeated_words": 2 / 5,
    }
    assert {name: signals[SIGNALS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert null_signals == [0] * len(SIGNALS)


def test_preference_pairs_cover_labeled_documents_evenly(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 10)) for doc_id in range(100)]
    )
    pairs = sort_rows(
        quality.build_preference_pairs(labels_df.select("doc_id", "label"), opponents=3)
    )
    assert Counter(winner for winner, _ in pairs) == dict.fromkeys(range(10, 100), 3)
    assert Counter(loser for _, loser in pairs) == dict.fromkeys(range(10), 27)


def test_fitted_weights_match_preference_log_odds(spark):
    signals_df = quality.compute_signals(
        documents(spark, [(1, "plain words"), (2, "LOUD WORDS!!")])
    )
    pairs_df = table(
        spark, record(winner=LONG, loser=LONG), [(1, 2)] * 30 + [(2, 1)] * 10
    )
    scored_df = quality.with_strength(
        signals_df, quality.fit_weights(signals_df, pairs_df)
    )
    strength = dict(scored_df.select("doc_id", "strength").collect())
    assert strength[1] - strength[2] == pytest.approx(math.log(3), abs=0.01)


def test_strength_quantile_is_exact_with_ties(spark):
    strengths = [9.0, 1.0, 5.0, 5.0, 5.0, 3.0, 7.0, 8.0]
    df = table(spark, record(key=LONG, strength=DOUBLE), list(enumerate(strengths)))
    assert [
        quality.compute_strength_quantile(df, quantile) for quantile in (0, 0.25, 0.5)
    ] == [1, 4, 5]


def test_rejects_unlabeled_junk_when_labels_oversample_junk(spark):
    good = [(doc_id, generate_text(doc_id, 30 + 40 * doc_id)) for doc_id in range(60)]
    junk = [
        (100 + n, generate_text(n, 30 + 90 * n).replace(" ", " ### "))
        for n in range(20)
    ]
    labels = [(doc_id, 1) for doc_id, _ in good[::6]] + [
        (doc_id, 0) for doc_id, _ in junk[::2]
    ]
    scores_df = quality.compute_quality_scores(
        documents(spark, good + junk + EDGE_CASE_DOCS), make_labels_df(spark, labels)
    )
    rows = scores_df.collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in good + junk + EDGE_CASE_DOCS
    )
    assert {row.doc_id for row in rows if not row.kept} - {900, 901} == {
        doc_id for doc_id, _ in junk
    }
    score_by_id = {row.doc_id: row.score for row in rows}
    assert 0 <= score_by_id[900] == score_by_id[901] <= 1


def test_keeps_all_documents_with_single_class_labels(spark):
    scores_df = quality.compute_quality_scores(
        documents(spark, EDGE_CASE_DOCS), make_labels_df(spark, [(904, 0)])
    )
    assert sort_rows(scores_df.select("score", "kept")) == [
        (pytest.approx(0.7), True)
    ] * len(EDGE_CASE_DOCS)


def test_quality_accuracy_on_held_out_documents(spark, folders):
    predictions_df = queries.document_quality(spark, folders["sf0.1"])
    confusion = holdout_confusion_counts(
        predictions_df, folders["sf0.1"], "quality", 0.7
    )
    assert confusion[0, 0] > 30 * confusion[0, 1]
    assert confusion[1, 1] > 200 * confusion[1, 0]


def test_toxicity_detects_unseen_spellings_and_scores_edge_cases(spark):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(60)]
    toxic = [
        (100 + n, f"{generate_text(100 + n, 40)} zwarxwit {generate_text(200 + n, 40)}")
        for n in range(20)
    ]
    labels = (
        [(doc_id, 0) for doc_id, _ in clean]
        + [(doc_id, 1) for doc_id, _ in toxic]
        + [(900, 0)]
    )
    unseen = [(500, f"{generate_text(500)}\nZWARXWITS!"), (501, "zwarxwit")]
    docs = documents(spark, clean + toxic + EDGE_CASE_DOCS + unseen)
    config = toxicity.TrainingConfig(max_rows=70, min_grams=10)
    rows = toxicity.score_toxicity(
        docs, make_labels_df(spark, labels), config
    ).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(docs.select("doc_id"))
    assert {row.doc_id for row in rows if row.score >= 0.3} == {
        doc_id for doc_id, _ in toxic + unseen
    }


def test_features_are_scaled_by_log_count_ratios_of_distinct_texts(spark):
    examples = [("ab", 1), ("Ab", 1), ("AB", 0), ("cd", 0), ("Cd", 0), *[("CD", 0)] * 9]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    )
    model = toxicity.fit_toxicity(
        docs, labels_df, toxicity.TrainingConfig(min_ratio=0, smoothing=3)
    )
    expected = [
        math.log((0 / 2 + 0.5) / (3 / 4 + 0.5)),
        math.log((2 / 2 + 0.5) / (1 / 4 + 0.5)),
    ]
    assert sorted(model.ratios) == pytest.approx(expected)


def test_toxicity_fit_shuffle_size_does_not_scale_with_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(8 * cores)]
    )
    toxic_word = when(col("id") % 2 == 1, "zwarxwit")
    text = concat_ws(" ", lit(generate_text(1, 3000)), "id", toxic_word).alias("text")

    def measure_shuffle_bytes(num_partitions: int) -> int:
        docs = spark.range(0, 8 * cores, 1, num_partitions).select(
            col("id").alias("doc_id"), text
        )
        with capture_shuffle_bytes(spark) as shuffle_bytes:
            toxicity.fit_toxicity(docs, labels_df)
        return sum(shuffle_bytes)

    assert measure_shuffle_bytes(4 * cores) < 1.5 * measure_shuffle_bytes(cores)


def test_duplicate_rows_do_not_affect_toxicity_model(spark):
    rows = [(1, "ab"), (1, "Ab"), (2, "AB"), (3, "cd"), (3, "Cd"), (4, "CD")]
    labels_df = make_labels_df(spark, [(1, 1), (2, 0), (3, 0), (4, 0)])
    config = toxicity.TrainingConfig(min_ratio=0, smoothing=3)
    baseline, with_duplicates = (
        toxicity.fit_toxicity(
            documents(spark, rows + rows[1:3] * repeats), labels_df, config
        )
        for repeats in (0, 20)
    )
    assert sorted(baseline.ratios) == pytest.approx(
        [math.log(0.5 / 1.25), math.log(1.5 / 0.75)]
    )
    assert with_duplicates.ratios == pytest.approx(baseline.ratios)
    assert with_duplicates.weights == pytest.approx(baseline.weights, abs=1e-4)


def test_falls_back_to_smoothed_prior_without_toxic_examples(spark):
    labels_df = make_labels_df(spark, [(900, 0), (904, 0)])
    scores_df = toxicity.score_toxicity(documents(spark, EDGE_CASE_DOCS), labels_df)
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [0.25] * len(EDGE_CASE_DOCS)
    )
    assert sort_rows(toxicity.score_toxicity(documents(spark, []), labels_df)) == []


def test_toxicity_accuracy_on_held_out_documents(spark, folders):
    predictions_df = queries.document_toxicity(spark, folders["sf0.1"])
    confusion = holdout_confusion_counts(predictions_df, folders["sf0.1"], "toxic", 0.3)
    assert confusion[1, 1] > 9 * confusion[1, 0]
    assert confusion[0, 0] > 200 * confusion[0, 1]
