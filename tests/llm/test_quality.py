import zlib

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.quality import (
    FEATURES,
    MIN_QUALITY_SCORE,
    drop_low_quality,
    fit_ranker,
    sample_preference_pairs,
    score_quality,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows, table

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: "again " * text.count(" "),
]


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a corpus in which every fifth document is corrupted."""
    texts = (prose(n, 40 + n) for n in range(300))
    return documents(
        spark,
        [
            (n, text if n % 5 else TEXT_CORRUPTIONS[n % 3](text))
            for n, text in enumerate(texts)
        ],
    )


def test_ranker_recovers_graded_preferences_from_pairs():
    features = np.random.default_rng(1).normal(7, size=(2000, len(FEATURES)))
    true_scores = 2 * features[:, 0] - features[:, 1]
    grades = np.digitize(true_scores - true_scores.mean(), [-2, 0, 2])
    winners, losers = sample_preference_pairs(grades)
    assert (grades[winners] > grades[losers]).all() and len(winners) <= 16 * len(grades)
    ranker = fit_ranker(features, winners, losers)
    assert (
        np.corrcoef(ranker.expand(features) @ ranker.weights, true_scores)[0, 1] > 0.95
    )


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark, mixed):
    filtered_df = drop_low_quality(
        mixed, labels(spark, [(n, int(n % 5 > 0)) for n in range(100)])
    )
    assert filtered_df.columns == mixed.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(n,) for n in range(300) if n % 5]


def test_drop_share_applies_to_full_corpus_regardless_of_sample(spark, mixed):
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(300)])
    scores_df = score_quality(mixed, labels_df, drop_share=0.5, max_labelled_rows=60)
    assert 145 <= scores_df.filter("NOT kept").count() <= 150
    assert collect_sorted_rows(
        score_quality(mixed.repartition(5), labels_df, 0.5, 60)
    ) == collect_sorted_rows(scores_df)


@pytest.mark.parametrize(
    "known",
    [[], [(1, 1), (2, None)], [(1, 0), (1, 1), (7, 1), (None, 0), (99, 1)]],
    ids=len,
)
def test_handles_edge_case_rows_and_labels(spark, known):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (7, prose(1, 200_000)),
            (8, "a"),
            (8, "a"),
            (None, "a"),
        ],
    )
    rows = score_quality(docs_df, labels(spark, known)).collect()
    assert len(rows) == 10
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= MIN_QUALITY_SCORE)
        for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (8, None)}) == 1
    assert all(row.kept for row in rows) == (len(known) < 5)


def test_handles_empty_input(spark):
    assert drop_low_quality(
        documents(spark, []), labels(spark, [(1, 0), (2, 1)])
    ).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    true_labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        > 0.97
    )
    assert held_out.keys().isdisjoint(
        row.doc_id for row in queries.load_training_labels(spark, data_dir).collect()
    )
