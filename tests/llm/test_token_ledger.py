"""Test ledger totals against a full recount, including replayed and interrupted batches."""

from collections import Counter

import pytest

from fragboard.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_delta,
    build_insert_delta,
    build_update_delta,
)
from fragboard.llm.tokens import SharedTokenizer
from fragboard.sources.local import create_local_table
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.llm.test_sequence_packing import BYTE_BPE, WORD_BPE, encode_texts
from tests.support import collect_row_counts, stopped_at


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer string, n_tokens int"
    return lambda *rows: create_local_table(spark, schema, rows)


def recounted(rows) -> Counter:
    doc_counts, token_counts = Counter(), Counter()
    for *key, n_tokens in rows:
        doc_counts[*key] += 1
        token_counts[*key] += n_tokens or 0
    return Counter((*key, doc_counts[key], token_counts[key]) for key in doc_counts)


def test_counts_edge_case_documents_per_tokenizer(spark, ledger):
    groups = [("en", "web"), (None, "web"), (None, None)]
    rows = [(*row, *groups[n % 3]) for n, row in enumerate(make_edge_case_rows(0))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = []
    for name in (WORD_BPE, BYTE_BPE):
        tokenizer = SharedTokenizer.load(spark, name)
        assert ledger.commit(name, build_insert_delta(count_tokens(docs_df, tokenizer)))
        for (_, _, lang, source), ids in zip(
            rows, encode_texts((row[1] for row in rows), name)
        ):
            expected.append((source, lang, tokenizer.version, len(ids)))
    assert collect_row_counts(ledger.totals()) == recounted(expected)


def test_totals_match_recount_after_inserts_updates_and_deletes(ledger, counts):
    unchanged = [
        ("web", "en", "v1", 10),
        ("web", "en", "v1", 10),
        (None, None, "v1", None),
    ]
    before = [("web", "en", "v1", 5), ("web", None, "v1", 7), ("web", "fr", "v1", 2)]
    after = [("web", "en", "v1", 6), ("web", "de", "v1", 7), ("web", "fr", "v2", 3)]
    deleted = [("books", "en", "v1", 99), ("web", "en", "v1", 10)]
    assert collect_row_counts(ledger.totals()) == {}
    ledger.commit(1, build_insert_delta(counts(*unchanged, *before, *deleted)))
    ledger.commit(
        2,
        build_update_delta(counts(*before), counts(*after)),
        build_delete_delta(counts(*deleted)),
    )
    assert ledger.commit("empty/batch", build_insert_delta(counts()))
    for batch_id in (1, 2, "empty/batch"):
        assert not ledger.commit(batch_id, build_insert_delta(counts(*unchanged)))
    assert collect_row_counts(ledger.totals()) == recounted(unchanged + after)
    assert collect_row_counts(ledger.totals(after=1)) == recounted(
        unchanged + before + deleted
    )


@pytest.mark.parametrize(("call_no", "after"), [(1, False), (2, False), (2, True)])
def test_batch_is_applied_exactly_once_when_retried_after_crash(
    ledger, counts, call_no, after
):
    row = ("web", "en", "v1", 4)
    ledger.commit(1, build_insert_delta(counts(row)))
    with stopped_at("fragboard.sources.files.Location.write_note", call_no, after):
        ledger.commit(2, build_insert_delta(counts(row)))
    assert ledger.commit(2, build_insert_delta(counts(row))) != after
    assert collect_row_counts(ledger.totals()) == recounted([row, row])


def test_rejects_batch_that_makes_group_totals_negative(ledger, counts):
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(1, build_delete_delta(counts(("web", "en", "v1", 4))))
    with pytest.raises(KeyError):
        ledger.totals(after=1)
