"""Test that tokenization and sequence packing preserve the reference tokenizer's exact ids."""

import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from fragboard.llm import queries
from fragboard.llm.sequence_packing import SequencePacker, first_fit
from fragboard.llm.tokens import SharedTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encode_texts(texts, name: str = WORD_BPE, tokenizer_dir=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_valid_packing(pieces, docs) -> None:
    """Assert that pieces cover each document and sequence without gaps or overlaps.

    Document ids must be unique.
    """
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append((piece.start, piece.length, piece))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length, piece))

    def get_contiguous_length(spans) -> int:
        *starts, end = accumulate((length for _, length, _ in sorted(spans)), initial=0)
        assert starts == [start for start, _, _ in sorted(spans)]
        return end

    assert len(by_document) == len(docs)
    assert max(map(get_contiguous_length, by_sequence.values())) <= 2048
    for (doc_id, _), ids in zip(docs, encode_texts(text for _, text in docs)):
        ids = np.array([*ids, 1], "<u4")
        assert get_contiguous_length(by_document[doc_id]) == len(ids)
        for start, length, piece in by_document[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                crc32(ids[start:][:length]),
                len(ids),
            )


def test_sample_is_packed_losslessly_with_high_utilization(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_valid_packing(pieces, read_rows(sample_dir, "documents", "doc_id", "text"))
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * num_sequences


def test_edge_case_rows_round_trip_across_many_groups(spark):
    rows = (
        make_edge_case_rows(0)
        + [(50, "a " * 63), (51, "a " * 64)]
        + [(52, generate_prose(1, 5))] * 400
    )
    packer = SequencePacker(
        SharedTokenizer.load(spark, WORD_BPE), 64, pad_id=7, group_bytes=20_000
    )
    sequences = packer.pack(with_conflicting_columns(documents(spark, rows))).collect()

    actual = Counter()
    hot_key_counts_by_group = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        for piece in sequence.pieces:
            actual[piece.doc_id, piece.start, *ids[piece.offset :][: piece.length]] += 1
            hot_key_counts_by_group[sequence.sequence_id >> 32] += piece.doc_id == 52
    assert actual == Counter(
        (doc_id, start, *(ids[start : start + 64] + [1])[:64])
        for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows))
        for start in range(0, len(ids) + 1, 64)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert max(hot_key_counts_by_group.values()) < 40


def test_packing_is_independent_of_input_order(spark):
    rows = [(n, generate_prose(n, n % 9)) for n in range(300)]
    packer = SequencePacker(
        SharedTokenizer.load(spark, WORD_BPE), 64, group_bytes=20_000
    )
    expected = sorted(packer.pack(documents(spark, rows)).collect())
    assert (
        sorted(packer.pack(documents(spark, rows[::-1]).coalesce(2)).collect())
        == expected
    )


def test_groups_are_distributed_evenly_and_partition_count_scales_with_corpus(spark):
    packer = SequencePacker(SharedTokenizer.load(spark, WORD_BPE), group_bytes=256)
    sequences_df = packer.pack(documents(spark, [(n, "") for n in range(640)]))
    sequences = sequences_df.withColumn("task", spark_partition_id()).collect()
    assert {sequence.task for sequence in sequences} == set(range(20))
    assert all(
        sequence.task == (sequence.sequence_id >> 32) % 20 for sequence in sequences
    )
    assert sum(sequence.n_tokens for sequence in sequences) == 640


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, "with_prefix_space.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, tmp_path, name):
    tokenizer_dir = None
    if name not in (WORD_BPE, BYTE_BPE):
        config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text())
        config["pre_tokenizer"]["add_prefix_space"] = True
        (tokenizer_dir := tmp_path).joinpath(name).write_text(json.dumps(config))
    rng = random.Random(1)
    fragments = [*" \n \n\t\r.,.'!1aZΣİé\u0301\u00a0\u2003\u3000\x85\x1c中"]
    fragments += [*"ßµªÿЙж", "'s", "the", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=n % 30)) for n in range(4000)
    ]
    ids, offsets = SharedTokenizer.load(spark, name, tokenizer_dir).encode(
        pa.array(texts)
    )
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == encode_texts(texts, name, tokenizer_dir)
