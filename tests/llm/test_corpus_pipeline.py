"""Tests for the corpus pipeline on synthetic cases, and for each query and stage on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fragboard.llm import queries
from fragboard.workspace import materialize
from tests.llm.corpora import (
    documents,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)

BENCHMARK_TEXT = generate_prose(900, 30)
CLEAN_DOCS = [(n, generate_prose(n, 100 + 30 * n)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, generate_low_quality_text(n, 100 + 60 * (n - 100))) for n in range(100, 130)
] + [(130, None), (131, "")]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[5][1]), (201, CLEAN_DOCS[59][1] + " thend")]
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(300)} {BENCHMARK_TEXT} {generate_prose(301)}")
]
REDACTED_DOCS = [(400, f'{generate_prose(400)} token = "<SECRET>"')]


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.quality_scores,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.languages,
        queries.main_texts,
        queries.packed_pieces,
        queries.benchmark_overlap,
        queries.secret_findings,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), jobs))
