"""Small test corpora. All texts, including low-quality and pseudo-language ones, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from fragboard.sources.local import create_local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung keit ge ver ü ä ei ch tz".split(),
    "fr": "eau oi é è ç que ai ment ou ier".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÄÖ İ ß ǅ Σ\u00a0no\u2003break\x85 e\u0301 🎯 中文",
    "123 456 !!! ###",
    "a\0b c\x1cd",
    "same same same same same same",
    "line\nline\n\n \n \nline\r\nline",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score fingerprint component component_id text_hash cell count group lot start end length ids "
    "segment slot term n_words kept host path rule verdict prefix digest value features label "
    "quality n_tokens tokenizer item_id row nb_rows"
).split()


def generate_prose(seed: int, nb_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random words, some of which occur frequently."""
    rng = random.Random(f"{seed}/{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(nb_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def generate_low_quality_text(seed: int, nb_words: int = 120) -> str:
    """Generate prose with one of three kinds of noise, selected by the seed."""
    words = generate_prose(seed, nb_words).split()
    noisy_variants = (" | ".join(words), "!! ".join(words).upper(), "### ".join(words))
    return noisy_variants[seed % len(noisy_variants)]


def make_document_row(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text, ...) tuples."""
    return create_local_table(
        spark, DOCUMENT_SCHEMA, [make_document_row(*values) for values in rows]
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, a reused id and null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(-1, 60_000), generate_prose(-2)],
            start=first_id,
        )
    )
    last_id, last_text = rows[-1]
    return [
        *rows,
        (last_id, last_text),
        (last_id, generate_prose(-3)),
        (None, generate_prose(-4)),
        (None, generate_prose(-5)),
    ]


def write_corpus(folder: Path, docs=(), labels=(), benchmark=(), pages=()) -> str:
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [make_document_row(*values) for values in docs],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            pages,
        ),
    }
    for table_name, (columns, rows) in tables.items():
        records = [dict(zip(columns, values, strict=True)) for values in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(record.values()) for record in table.to_pylist()]
