"""Tests for language identification on held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from fragboard.llm import language_id, queries
from fragboard.llm.language_id import LanguageIdentifier, hash_subwords
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_row_counts


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (n, generate_prose(n, 60, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    rows += [(n, generate_prose(n, 60), "en") for n in range(40, 2000)]
    rows += [
        (1, None, "de"),
        (2, "123", "digits"),
        (3, generate_prose(3, 60, "de"), None),
    ]
    model = LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, rows)), max_examples=400
    )
    assert model.languages == tuple(sorted(SYLLABLES))

    def predict(texts):
        docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
        return [
            prediction
            for (prediction,) in docs_df.select(model.identify("text")).collect()
        ]

    return predict


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_identifies_rare_languages_and_short_texts(identify):
    cases = [
        (lang, generate_prose(-n, size, lang))
        for lang in SYLLABLES
        for n, size in enumerate((4, 300))
    ]
    for (lang, _), prediction in zip(
        cases, identify(text.upper() for _, text in cases)
    ):
        assert (prediction.lang, prediction.accepted) == (lang, True)


def test_prediction_uses_full_text(identify):
    (prediction,) = identify(
        [generate_prose(1, 8000, "en") + " " + generate_prose(1, 50_000, "fr")]
    )
    assert prediction.lang == "fr"


def test_unknown_script_is_rejected_but_assigned_a_known_language(identify):
    (prediction,) = identify(["αυτό είναι ένα κείμενο " * 20])
    assert prediction.lang in SYLLABLES and not prediction.accepted


def test_only_texts_without_letters_are_undetermined(identify):
    texts = [text for _, text in make_edge_case_rows(0)] + ["\u0301 ½ Ⅷ _"]
    for text, prediction in zip(texts, identify(texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0.25 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0, False)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "word", "en")], "en")]
)
def test_fit_handles_empty_or_single_language_training_data(spark, rows, expected):
    model = LanguageIdentifier.fit(documents(spark, rows))
    (prediction,) = (
        documents(spark, [(1, "text")]).select(model.identify("text")).first()
    )
    assert prediction.lang == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id: int) -> str:
        return "secret" if crc32(str(doc_id).encode()) % 3 == 1 else "en"

    data_dir = write_corpus(
        tmp_path, [(n, generate_prose(n), get_label(n)) for n in range(20)]
    )
    assert collect_row_counts(queries.languages(spark, data_dir), "lang_pred") == {
        ("en",): 20
    }


def test_subwords_respect_word_boundaries_and_are_independent_of_block_size(
    monkeypatch,
):
    def get_hash_buckets(text: str) -> list[int]:
        return np.concatenate(list(hash_subwords(text))).tolist()

    assert len(get_hash_buckets("ab")) == len(["_a", "_ab", "_ab_", "ab", "ab_", "b_"])
    assert get_hash_buckets("Ab, 12 cde") == get_hash_buckets("ab") + get_hash_buckets(
        "cde"
    )
    single_block_buckets = get_hash_buckets(generate_prose(1))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert get_hash_buckets(generate_prose(1)) == single_block_buckets
