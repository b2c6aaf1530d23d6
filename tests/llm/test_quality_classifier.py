"""Test the quality classifier on held-out documents and its word vectors against a reference."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fragboard.llm import queries
from fragboard.llm.quality_classifier import Network, QualityClassifier
from fragboard.llm.training import bounded_sample, fit_temperature
from fragboard.llm.word_vectors import RandomIndexing
from fragboard.sources.local import create_local_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_row_counts

LABEL_SCHEMA = "doc_id bigint, quality int"
LABELED_DOCS = [
    (n, generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n))
    for n in range(120)
]
QUALITY_LABELS = [(n, int(n % 4 != 0)) for n in range(120)]


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert set(zip(rows_by_id)) == set(read_rows(sample_dir, "documents", "doc_id"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        held_out_rows = [
            rows_by_id[n]
            for n, label in labels
            if label == quality and rows_by_id[n].held_out
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) >= 0.9


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path_factory):
    flipped_labels = [
        (n, q ^ (crc32(str(n).encode()) % 3 == 1)) for n, q in QUALITY_LABELS
    ]
    modified_docs = [(n, text, "xx", f"site{n}") for n, text in reversed(LABELED_DOCS)]
    baseline_scores, modified_scores = (
        collect_row_counts(
            queries.quality_scores(
                spark, write_corpus(tmp_path_factory.mktemp("c"), *tables)
            )
        )
        for tables in ((LABELED_DOCS, QUALITY_LABELS), (modified_docs, flipped_labels))
    )
    assert baseline_scores == modified_scores


def test_scores_and_filters_edge_case_rows(spark):
    rows = [
        *LABELED_DOCS,
        *make_edge_case_rows(200),
        (300, generate_prose(0, 100) + " " + generate_low_quality_text(0, 40_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    dirty_labels = [(1, 1), (2, None), (None, 0), (3, 7), (999, 0), (200, 1), (201, 1)]
    model = QualityClassifier.fit(
        docs_df,
        create_local_table(spark, LABEL_SCHEMA, QUALITY_LABELS + dirty_labels),
        100,
    )
    scores = dict(docs_df.select("text", model.score("text")).collect())

    assert scores[None] == scores[""] == scores[" \t\n\x0b\x0c\r"] == 0
    assert scores[rows[-1][1]] < 0.5 < scores[generate_prose(-2)]
    expected_df = with_conflicting_columns(
        documents(spark, [r for r in rows if scores[r[1]] >= 0.5])
    )
    assert collect_row_counts(model.keep_good(docs_df)) == collect_row_counts(
        expected_df
    )


def test_non_blank_text_scores_one_half_without_labels(spark):
    model = QualityClassifier.fit(
        documents(spark, []), create_local_table(spark, LABEL_SCHEMA)
    )
    assert (
        documents(spark, [(1, "a word")]).select(model.score("text")).first()[0] == 0.5
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    indexing = RandomIndexing()
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "my red car",
        "my blue car",
        "alone",
    ] * 5
    vectors = indexing.learn(documents(spark, enumerate(texts)))
    cat, dog, red = indexing.pool(pa.array(["cat", "dog", "red"]), vectors)[:, :-3]
    assert cat @ dog > 0.3 > cat @ red
    reordered_df = documents(spark, enumerate(sorted(texts))).coalesce(1)
    assert (indexing.learn(reordered_df) == vectors).all()


def test_pooling_does_not_truncate_long_text():
    indexing = RandomIndexing(buckets=64, dimensions=4)
    vectors = np.random.default_rng(0).normal(size=(64, 4)).astype(np.float32)
    words = generate_prose(1, 40_000).replace(",", " ,").replace(".", " .").split()
    embeddings = vectors[[crc32(word.encode()) % 64 for word in words]].astype(float)
    mean = embeddings.mean(axis=0)
    adjacent_similarity = (embeddings[1:] * embeddings[:-1]).sum() / len(words)
    expected = [*mean, np.linalg.norm(mean), adjacent_similarity, np.log1p(len(words))]
    pooled = indexing.pool(pa.array([None, generate_prose(1, 40_000)]), vectors)
    assert np.allclose(pooled, [[0] * 7, expected], atol=1e-3)


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 3))
    true_probabilities = 1 / (1 + np.exp(-6 * features[:, 0] * features[:, 1]))
    labels = (rng.random(6000) < true_probabilities).astype(int)
    network = Network.fit_calibrated(features[:3000], labels[:3000], seed=0)
    scores = network.probabilities(features[3000:])
    for mask in (scores < 0.5, scores >= 0.5):
        assert scores[mask].mean() == pytest.approx(
            labels[3000:][mask].mean(), abs=0.04
        )
    assert ((scores >= 0.5) == labels[3000:]).mean() > 0.8


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-log_odds))).astype(int)
    logits = np.stack([0 * log_odds, 3 * log_odds], axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.15)


def test_bounded_sample_respects_limit_with_many_duplicates(spark):
    skewed_df = spark.range(3000).selectExpr("greatest(id, 1000) AS id")
    sample = bounded_sample(skewed_df, 50, seed=1).collect()
    assert len(set(sample)) == 50
    assert bounded_sample(skewed_df.repartition(3), 50, seed=1).collect() == sample
