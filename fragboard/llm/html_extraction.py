"""Extract the main text of web pages by classifying blocks with a conditional random field."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode

from fragboard.llm.chain_crf import NUM_TRANSITION_TYPES, LabeledSequence, ChainCrf
from fragboard.llm.columns import sanitize_text
from fragboard.llm.html_blocks import Page, parse_page
from fragboard.llm.html_features import extract_block_features
from fragboard.llm.tasks import prepare_python_tasks
from fragboard.llm.training import take_deterministic_sample, approx_sample

MAX_TRAINING_SEQUENCES = 2000
BLOCKS_PER_SEQUENCE = 200

_BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class MainTextExtractor:
    """Separates article text from boilerplate: menus, sidebars, notices, ads, forms, comments."""

    model: ChainCrf

    @classmethod
    def fit(
        cls,
        labeled_pages: DataFrame,
        max_sequences: int = MAX_TRAINING_SEQUENCES,
        seed: int = 0,
    ) -> "MainTextExtractor":
        """Train on pages with an ``html`` column and the expected output in ``main_text``.

        Pages are split into sequences of up to `BLOCKS_PER_SEQUENCE` blocks, and at most
        ``max_sequences`` are used. Rows with a null are dropped and duplicates count once. Raises
        ValueError if no page has any text.
        """

        @arrow_udf("array<string>")
        def encode_sequences(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
            rows = zip(pages.to_pylist(), main_texts.to_pylist())
            encoded = [
                [json.dumps(seq) for seq in _build_training_sequences(*row)]
                for row in rows
            ]
            return pa.array(encoded, pa.list_(pa.utf8()))

        prepare_python_tasks(labeled_pages.sparkSession)
        sampled_df = approx_sample(
            labeled_pages.select("html", "main_text").dropna(), max_sequences, seed
        )
        examples = sampled_df.select(
            explode(encode_sequences(sanitize_text("html"), sanitize_text("main_text")))
        )
        examples = take_deterministic_sample(examples, max_sequences, seed).collect()
        if not examples:
            raise ValueError("There is no labelled page with any text")
        return cls(
            ChainCrf.fit(
                [LabeledSequence(*json.loads(example)) for (example,) in examples]
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Return a full page's main content blocks in document order, joined by two newlines.

        Within a block, character references are decoded and whitespace, including ``<br>``, is
        collapsed to one space. The result is empty if ``html`` is null or empty, or if no block is
        classified as main text.
        """

        @arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self._extract(parse_page(page.as_py())) for page in pages), pa.utf8()
            )

        return extract(sanitize_text(html))

    def _extract(self, page: Page) -> str:
        predictions = self.model.decode(extract_block_features(page), _links(page))
        return _BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(page.blocks, predictions) if is_main
        )


def _links(page: Page) -> list[int]:
    """Return each block's CRF transition type. Blocks close in the DOM tend to share a label."""
    return [min(block.climb, NUM_TRANSITION_TYPES - 1) for block in page.blocks]


def _build_training_sequences(html: str, main_text: str) -> Iterator[LabeledSequence]:
    page = parse_page(html)
    target_texts = [
        " ".join(block.split()) for block in main_text.split(_BLOCK_SEPARATOR)
    ]
    labels = _label_blocks([block.text for block in page.blocks], target_texts)
    columns = ([*map(sorted, extract_block_features(page))], _links(page), labels)
    for start in range(0, len(page.blocks), BLOCKS_PER_SEQUENCE):
        yield LabeledSequence(
            *(column[start : start + BLOCKS_PER_SEQUENCE] for column in columns)
        )


def _label_blocks(block_texts: Sequence[str], target_texts: Sequence[str]) -> list[int]:
    """Label blocks that match a target text with 1 and all others with 0.

    Matching runs in reverse so that a breadcrumb is not mistaken for the headline.
    """
    unmatched_counts = Counter(target_texts)
    labels = []
    for text in reversed(block_texts):
        labels.append(int(unmatched_counts[text] > 0))
        unmatched_counts[text] -= 1
    return labels[::-1]
