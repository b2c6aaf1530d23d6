"""Test the quality rules against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, lit

from fragboard.llm import queries
from fragboard.llm.quality_rules import NgramRatio, apply_rules
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NEUTRAL_NGRAM_RATIO = NgramRatio((0,))


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_metrics_match_reference_and_low_quality_docs_are_dropped(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    assert {
        n: tuple(row[name] for name in METRIC_COLUMNS) for n, row in rows_by_id.items()
    } == {n: compute_expected_metrics(text) for n, text in docs}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        eligible_rows = [
            rows_by_id[n]
            for n, label in labels
            if label == quality and not rows_by_id[n].base_failed
        ]
        assert np.mean([row.kept == quality for row in eligible_rows]) > 0.95


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "c", "é*", " ", " ", " ", "\n", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + make_edge_case_rows(200)
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, rows)), NEUTRAL_NGRAM_RATIO
    )
    expected = [(n, *compute_expected_metrics(text)) for n, text in rows]
    assert collect_row_counts(
        result_df, "doc_id", *METRIC_COLUMNS, "kept", "score"
    ) == Counter((*values, not values[-1], "extra") for values in expected)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).select(concat(lit("w"), "id").alias("word"))
    words_by_hash_df = words_df.groupBy(F.hash("word", lit("b"), lit("c"))).agg(
        collect_list("word")
    )
    first, second = (
        words_by_hash_df.toDF("hash", "words").filter("size(words) = 2").first().words
    )
    text = f"{first} b c x {second} b c y {first} b c"
    assert (
        apply_rules(documents(spark, [(1, text)]), NEUTRAL_NGRAM_RATIO)
        .first()
        .n_repeat_words
        == 6
    )


def test_thresholds_are_inclusive(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:24] + ["x"] * 26,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = apply_rules(docs_df, NEUTRAL_NGRAM_RATIO, min_log_ratio=0)
    assert [row.kept for row in result_df.collect()] == [True, False, True, False]


def test_log_ratio_matches_ratio_of_smoothed_multinomials(spark):
    def extract_ngrams(*texts: str) -> list:
        tokenized = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
        return [ngram for tokens in tokenized for ngram in (*tokens, *pairwise(tokens))]

    trusted_texts = [generate_prose(n, 20) for n in range(3)]
    raw_texts = [
        *trusted_texts,
        *[generate_low_quality_text(n, 20) for n in range(3)] * 2,
        "",
    ]
    trusted_counts = Counter(extract_ngrams(*trusted_texts))
    raw_counts = Counter(extract_ngrams(*raw_texts))
    scale = trusted_counts.total() / raw_counts.total()
    corpus_dfs = [
        documents(spark, enumerate([*texts, None]))
        for texts in (raw_texts, trusted_texts)
    ]
    ratio = NgramRatio.fit(*corpus_dfs, buckets=1 << 17, smoothing=1)
    for row in apply_rules(corpus_dfs[0], ratio).collect():
        weights = [
            (trusted_counts[g] + 1) / (raw_counts[g] * scale + 1)
            for g in extract_ngrams(row.text or "")
        ]
        expected = sum(map(math.log, weights)) / max(len(weights), 1)
        assert row.log_ratio == pytest.approx(expected, abs=0.02)


def test_ngram_ratio_is_neutral_without_trusted_texts(spark):
    assert (
        NgramRatio.fit(
            documents(spark, [(1, generate_low_quality_text(1))]), documents(spark, [])
        )
        == NEUTRAL_NGRAM_RATIO
    )
