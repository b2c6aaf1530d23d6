"""Tests for the positional index and decontamination against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from fragboard.llm import queries
from fragboard.llm.decontamination import measure_contamination, drop_contaminated
from fragboard.llm.positional_index import PositionalIndex
from fragboard.sources.local import create_local_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    return dict(ngram_index)


def compute_expected_contamination(docs, items, ngram_size: int = 10) -> list[tuple]:
    ngram_index = build_ngram_index(items, ngram_size)
    report = []
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted_ids,
                bool(matched_positions),
            )
        )
    return report


def generate_random_texts(seed: int, nb_texts: int, lengths: range) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["the", "The", "the,", "a", "é", "É", "7"]
    return [
        (n, " ".join(rng.choices(vocabulary, k=rng.choice(lengths))))
        for n in range(nb_texts)
    ]


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = compute_expected_contamination(
        docs, read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert any(contaminated for *_, contaminated in expected)
    assert collect_row_counts(queries.benchmark_overlap(spark, sample_dir)) == Counter(
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in expected
    )


def test_edge_cases_match_reference_across_segments_and_blocks(spark, tmp_path):
    docs = (
        generate_random_texts(1, 300, range(40))
        + make_edge_case_rows(300)
        + [(400, "same " * 30_000)]
    )
    items = generate_random_texts(2, 25, range(3, 9)) * 2 + [
        (30, None),
        (31, " !"),
        (32, "two-Words"),
    ]
    items += [
        (None, "one"),
        (32, "same " * 7),
        (100, "same " * 4),
        (33, generate_prose(-1, 60_000)[-90:]),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs))
    PositionalIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=900)
    index = PositionalIndex(spark, str(tmp_path / "index"))
    benchmark_df = create_local_table(spark, BENCHMARK_SCHEMA, items)

    report = measure_contamination(index, benchmark_df, window_words=4).collect()
    actual = Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report
    )
    assert actual == Counter(compute_expected_contamination(docs, items, 4))
    multi_block_df, single_block_df = (
        index.matches(benchmark_df, 4, block_bytes=size) for size in (300, 10**6)
    )
    assert collect_row_counts(multi_block_df) == collect_row_counts(single_block_df)


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_matches_are_minimal_spans_within_slop(spark, slop):
    def contains_subsequence(words, ngram) -> bool:
        remaining = iter(words)
        return all(word in remaining for word in ngram)

    docs = generate_random_texts(3, 60, range(25))
    items = generate_random_texts(4, 8, range(2, 7))
    expected = {
        (doc_id, str(item_id), position)
        for doc_id, words in ((n, tokenize_words(text)) for n, text in docs)
        for ngram, item_ids in build_ngram_index(items, 4).items()
        for start in range(len(words))
        for end in range(start + 1, min(start + len(ngram) + slop, len(words)) + 1)
        if contains_subsequence(span := words[start:end], ngram)
        and not contains_subsequence(span[1:], ngram)
        and not contains_subsequence(span[:-1], ngram)
        for item_id in item_ids
        for position in range(start, end)
    }
    index = PositionalIndex.build(documents(spark, docs), segment_bytes=300)
    matches = index.matches(
        create_local_table(spark, BENCHMARK_SCHEMA, items), 4, slop
    ).collect()
    assert {
        (m.doc_id, m.item_id, pos) for m in matches for pos in range(m.start, m.end)
    } == expected


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    leaked_text = generate_prose(9, 10)
    first_half = leaked_text.split(" ", 5)[:5]
    second_half = leaked_text.split(" ", 5)[5]
    clean_rows = [(1, generate_prose(1))] * 2 + [(None, generate_prose(2)), (3, None)]
    clean_rows += [(4, " ".join(first_half)), (5, second_half)]
    contaminated_rows = [
        (1, f"{generate_prose(3)} {leaked_text}"),
        (None, leaked_text.upper()),
        (6, leaked_text),
        (6, leaked_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows)
    ).coalesce(1)
    result_df = drop_contaminated(
        docs_df, create_local_table(spark, BENCHMARK_SCHEMA, [(1, leaked_text)])
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, create_local_table(spark, BENCHMARK_SCHEMA))
    ) == collect_row_counts(docs_df)
