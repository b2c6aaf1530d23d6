"""Test SimHash grouping and pivot search against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64

from fragboard.llm import queries
from fragboard.llm.pivots import PivotSearch
from fragboard.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from fragboard.sources.local import create_local_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, spark_settings
from tests.test_social import find_connected_components


def simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [f"{xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    fingerprints = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return list(map(tuple, fingerprints[pair_indices].tolist()))


def compute_expected_groups(rows) -> Counter:
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in rows]
    expected = Counter()
    for group in find_connected_components(
        find_near_duplicate_pairs((value for _, value in hashed_docs), 2)
    ):
        members = [member for member in hashed_docs if member[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, component_id) for member in members)
    return expected


def to_unsigned(value: int) -> int:
    return value % 2**64


def make_near_duplicate_chain(first_id: int) -> list[tuple]:
    words, rows = generate_prose(1, 900).split(), []
    for step in range(60):
        words[13 * step] = f"edit{step}"
        rows.append((first_id - step, " ".join(words)))
    return rows


def test_sample_groups_match_brute_force(spark, sample_dir):
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = compute_expected_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(
            (doc_id, int(hex_digits, 16), component_id)
            for doc_id, hex_digits, component_id in actual
        )
        == expected
    )


def test_groups_edge_cases_transitive_chains_and_exact_duplicates(spark, tiny_shards):
    rows = (
        make_edge_case_rows(0)
        + make_near_duplicate_chain(200)
        + [(n, generate_prose(2)) for n in range(300, 340)]
    )
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = compute_expected_groups(rows)
    assert (
        Counter((r.doc_id, to_unsigned(r.fingerprint), r.component_id) for r in actual)
        == expected
    )
    assert any(
        a.component_id == b.component_id
        and to_unsigned(a.fingerprint ^ b.fingerprint).bit_count() > 2
        for a in actual
        for b in actual
        if a.doc_id in range(141, 201)
    )


def test_fingerprints_respect_shingle_size_and_match_spark_xxhash64(spark):
    docs_df = documents(spark, [(1, "just three words"), (2, generate_prose(3))])
    fingerprints = dict(
        collect_row_counts(
            compute_fingerprints(docs_df, shingle_words=5), "doc_id", "fingerprint"
        ).keys()
    )
    assert fingerprints[1] == docs_df.select(xxhash64("text")).first()[0]
    assert to_unsigned(fingerprints[2]) == simhash(generate_prose(3), 5)


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 4096), (2, 4096), (2, 100), (4, 4096)]
)
def test_pivot_search_preserves_connected_components_with_skewed_cells(
    spark, distance, cell_limit
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, positions, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1200))]
    values = {
        *base_values,
        *(
            flip_random_bits(value, range(64), rng.randint(1, 5))
            for value in base_values
        ),
    }
    values |= {
        flip_random_bits(base_values[-1], range(0, 64, 4), rng.randint(2, 9))
        for _ in range(1500)
    }
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_table(
        spark, "fingerprint bigint", zip(signed_values)
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        edges = PivotSearch(distance, cell_limit).links(fingerprints_df).collect()
    expected = find_connected_components(
        (a, b) for a, b in find_near_duplicate_pairs(values, distance) if a != b
    )
    assert (
        find_connected_components((to_unsigned(a), to_unsigned(b)) for a, b in edges)
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    unique_rows = [
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (4, None),
        (6, generate_prose(3)),
        (None, generate_prose(4)),
    ]
    duplicate_rows = [
        (2, generate_prose(1).upper()),
        (None, generate_prose(1)),
        (5, " "),
        (6, generate_prose(3)),
        (None, generate_prose(4)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    )
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        with_conflicting_columns(documents(spark, unique_rows))
    )


def test_rejects_invalid_parameters(spark):
    for invalid_kwargs in ({"shingle_words": 0}, {"max_distance": 7}):
        with pytest.raises(ValueError):
            find_near_duplicate_groups(documents(spark, []), **invalid_kwargs)
