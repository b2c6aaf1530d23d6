"""Language identification from averaged subword embeddings (Joulin et al., 2016).

Subwords are the character n-grams of a text's lowercased words, including word boundaries, hashed
into a fixed-size table. A linear softmax classifier predicts the language from their mean
embedding.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from fragboard.llm.columns import sanitize_text
from fragboard.llm.tasks import prepare_python_tasks
from fragboard.llm.training import (
    draw,
    fit_temperature,
    take_deterministic_sample,
    softmax,
)
from fragboard.workspace import materialize_counted

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_CHARACTERS_AT_ONCE = 1 << 15
_WORD_END = 0
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Each example is 8 spans of 64 subwords, evenly spaced across the text. Training and calibration
# use random crops of it so that confidence scores are also reliable for short texts.
_STRETCHES, _STRETCH_LENGTH = 8, 64
_CROP_LENGTHS = (4, 16, 64, 256, _STRETCHES * _STRETCH_LENGTH)
_CALIBRATION_SHARE = 5
_BATCH_SIZE, _MIN_STEPS, _EPOCHS = 32, 1500, 8
_EMBEDDING_RATE, _OUTPUT_RATE = 2.0, 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language of a text and rejects low-confidence predictions."""

    languages: tuple[str, ...]
    embeddings: Broadcast
    output: np.ndarray
    temperatures: tuple[float, ...]
    min_score: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        precision: float = 0.99,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` documents.

        The sample is stratified with an equal quota per language. Rows with no language or no
        letters are ignored, and duplicates count once. A fifth of the examples is held out to fit
        a temperature per text length and the lowest score threshold that achieves ``precision``.
        """
        prepare_python_tasks(docs.sparkSession)
        examples, example_langs = _collect_examples(docs, max_examples, seed)
        languages, labels = np.unique(example_langs, return_inverse=True)
        holdout_mask = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            holdout_mask[np.flatnonzero(labels == label)[1::_CALIBRATION_SHARE]] = True
        rng = np.random.default_rng(seed)
        model = _train(
            examples[~holdout_mask], labels[~holdout_mask], len(languages), rng
        )
        calibration = _calibrate(
            *model, examples[holdout_mask], labels[holdout_mask], precision, rng
        )
        embeddings = docs.sparkSession.sparkContext.broadcast(model[0])
        return cls(tuple(languages.tolist()), embeddings, model[1], *calibration)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, its calibrated ``score``, and ``accepted``.

        Rejected predictions keep their language and score. Ties are broken by language name. Text
        that is null or has no letters gives ``und`` with score 0 and is not accepted, as does all
        text if the model was trained on no languages.
        """

        @arrow_udf("lang string, score double, accepted boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            langs, scores = zip(*(self._likeliest(text.as_py()) for text in texts))
            columns = [langs, scores, np.array(scores) >= self.min_score]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

        return predict_language(sanitize_text(text))

    def _likeliest(self, text: str) -> tuple[str, float]:
        embedding_sum = np.zeros(_DIMENSIONS)
        num_subwords = 0
        for chunk in hash_subwords(text):
            embedding_sum += np.ones(
                len(chunk), np.float32
            ) @ self.embeddings.value.take(chunk, axis=0)
            num_subwords += len(chunk)
        if not num_subwords or not self.languages:
            return UNDETERMINED, 0.0
        temperature = np.interp(
            np.log(num_subwords), np.log(_CROP_LENGTHS), self.temperatures
        )
        scores = softmax(embedding_sum @ self.output / num_subwords / temperature)
        return self.languages[scores.argmax()], float(scores.max())


def hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's 2- to 4-character subwords in chunks, in text order."""
    if not any(map(str.isalpha, text)):
        return
    code_points = _build_case_fold_table()[
        np.frombuffer(f" {text}   ".encode("utf-32-le"), "<u4")
    ]
    for start in range(0, len(text) + 1, _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + _LONGEST_SUBWORD - 1]
        num_starts = len(chunk) - _LONGEST_SUBWORD + 1
        buckets = np.empty((num_starts, _LONGEST_SUBWORD - 1), np.int32)
        is_subword = np.empty(buckets.shape, bool)
        is_letter = chunk != _WORD_END
        hashes = (chunk[:num_starts] + 1) * _HASH_FACTOR
        within_word = is_letter[:num_starts] | is_letter[1 : num_starts + 1]
        for offset in range(1, _LONGEST_SUBWORD):
            hashes = (
                hashes ^ (hashes >> 15) ^ chunk[offset : num_starts + offset]
            ) * _HASH_FACTOR
            buckets[:, offset - 1] = hashes >> (32 - _BUCKET_BITS)
            is_subword[:, offset - 1] = within_word
            within_word &= is_letter[offset : num_starts + offset]
        yield buckets[is_subword]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to `_WORD_END`."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _WORD_END
        )
        for character in characters
    )
    return np.fromiter(folded, np.uint32)


def _collect_examples(
    docs: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, list[str]]:
    labeled_df = docs.select("text", "lang").filter(col("lang").isNotNull())
    lang_counts, num_languages = materialize_counted(labeled_df.groupBy("lang").count())
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; a model can learn {MAX_LANGUAGES}"
        )

    @arrow_udf("binary")
    def encode_examples(texts: pa.Array) -> pa.Array:
        return pa.array([_encode_example(text.as_py()) for text in texts], pa.binary())

    is_sampled = draw(seed, "text") * col("count") * num_languages < size
    sampled_df = labeled_df.join(broadcast(lang_counts), "lang").filter(is_sampled)
    rows = sampled_df.select(
        encode_examples(sanitize_text("text")).alias("example"), "lang"
    )
    rows = [
        row
        for row in take_deterministic_sample(rows, size, seed).collect()
        if row.example
    ]
    examples = np.frombuffer(b"".join(row.example for row in rows), np.int32)
    return examples.reshape(-1, _CROP_LENGTHS[-1]), [row.lang for row in rows]


def _encode_example(text: str) -> bytes | None:
    if not (chunks := list(hash_subwords(text))):
        return None
    buckets = np.concatenate(chunks)
    starts = np.arange(_STRETCHES) * len(buckets) // _STRETCHES
    return buckets.take(
        starts[:, None] + np.arange(_STRETCH_LENGTH), mode="wrap"
    ).tobytes()


def _random_crop(
    examples: np.ndarray, length: int, rng: np.random.Generator
) -> np.ndarray:
    start = rng.integers(examples.shape[1] - length + 1)
    return examples[:, start : start + length]


def _train(
    examples: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output weights by stochastic gradient descent on the log loss."""
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages)).astype(
        np.float32
    )
    num_steps = (
        max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE)
        if num_languages > 1
        else 0
    )
    for step in range(num_steps):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        length = _CROP_LENGTHS[step % (len(_CROP_LENGTHS) - 1)]
        crops = _random_crop(examples[batch], length, rng)
        mean_embeddings = embeddings[crops].mean(axis=1)
        error = softmax(mean_embeddings @ output)
        error[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        error *= 1 - step / num_steps
        updates = np.repeat(
            error @ output.T * (_EMBEDDING_RATE / length), length, axis=0
        )
        flat_indices = crops.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(
            embeddings.reshape(-1), flat_indices.reshape(-1), updates.reshape(-1)
        )
        output -= _OUTPUT_RATE * mean_embeddings.T @ error
    return embeddings, output


def _calibrate(
    embeddings: np.ndarray,
    output: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> tuple[tuple[float, ...], float]:
    """Fit a temperature for each of `_CROP_LENGTHS` and an acceptance threshold of at least 0.5."""
    if not len(labels):
        return (1.0,) * len(_CROP_LENGTHS), precision
    temperatures, scores, is_correct = [], [], []
    for length in _CROP_LENGTHS:
        mean_embeddings = [
            embeddings[crop].mean(axis=0)
            for crop in _random_crop(examples, length, rng)
        ]
        logits = np.array(mean_embeddings, np.float64) @ output
        temperatures.append(fit_temperature(logits, labels))
        scores.extend(softmax(logits / temperatures[-1]).max(axis=1))
        is_correct.extend(logits.argmax(axis=1) == labels)
    descending_order = np.argsort(scores)[::-1]
    precision_at_k = np.cumsum(np.take(is_correct, descending_order)) / np.arange(
        1, len(scores) + 1
    )
    threshold = np.take(scores, descending_order)[precision_at_k >= precision].min(
        initial=1.0
    )
    return tuple(temperatures), max(float(threshold), 0.5)
