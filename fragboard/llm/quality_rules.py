"""Quality filtering in pure Spark SQL, using repetition counts and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted to trusted texts
and one to the raw corpus (Xie et al., 2023). A token is a word or a run of punctuation. Low-quality
text consists of n-grams found in the corpus but not in the trusted texts, so its log ratio is well
below zero.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fragboard.functions.once import with_columns_no_pushdown
from fragboard.llm.columns import let

DEFAULT_BUCKETS = 1 << 14
MAX_BUCKETS = 1 << 20
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.35

# JVM regexes match listed characters with one lookup, but test ranges and named classes one by one.
_WORD_CHAR_PATTERN = f"[^{whitespace}]"
_TOKEN_PATTERN = f"[^{whitespace}{re.escape(punctuation)}]+|[{re.escape(punctuation)}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3

# Weights are fixed-point integers so that sums do not depend on summation order.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class NgramRatio:
    """Log ratio of trusted to raw probability for each n-gram hash bucket."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
        smoothing: float = 8.0,
    ) -> "NgramRatio":
        """Fit weights from the n-gram counts of ``text`` in both inputs, including duplicate rows.

        ``smoothing`` is added to each trusted bucket count, and a proportional amount to each raw
        count, so rare n-grams have little influence. If either input has no words, all weights
        are 0. Only the two counts per bucket are collected to the driver.
        """
        if not 0 < buckets <= MAX_BUCKETS:
            raise ValueError(f"The number of buckets must be 1 to {MAX_BUCKETS}")
        raw_counts = _count_ngrams(raw_df, buckets)
        trusted_counts = _count_ngrams(trusted_df, buckets)
        if not raw_counts or not trusted_counts:
            return cls((0,))
        scale = sum(trusted_counts.values()) / sum(raw_counts.values())
        ratios = (
            (trusted_counts.get(bucket, 0) + smoothing)
            / (raw_counts.get(bucket, 0) * scale + smoothing)
            for bucket in range(buckets)
        )
        return cls(tuple(round(math.log(ratio) * _UNITS_PER_NAT) for ratio in ratios))

    def log_ratio(self, text: Column) -> Column:
        """Return the mean weight of the text's n-grams in nats, or 0 if it has none."""
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def add_weight(total: Column, ngram: Column) -> Column:
            return total + weights[pmod(ngram, lit(len(self.weights)))]

        def compute_mean_weight(ngrams: Column) -> Column:
            total = aggregate(ngrams, lit(0).cast("bigint"), add_weight)
            return total / _UNITS_PER_NAT / greatest(size(ngrams), lit(1))

        return let(_hash_ngrams(text), compute_mean_weight)


def apply_rules(
    docs: DataFrame,
    ratio: NgramRatio,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for ``text``, replacing columns of the same name.

    Words are split on ASCII whitespace, and null text has no words. The added columns are
    ``n_words``; ``word_chars``, the number of code points in those words; ``n_symbols``;
    ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, the number of words covered by a repeated three-word window; ``log_ratio``;
    ``base_failed``, true if there are too few words or too many repeated words; and ``kept``, true
    if the text passes those checks and reaches ``min_log_ratio``. Values equal to a threshold pass.

    This is a projection with no shuffle: every row, including duplicates, is scored independently.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        fields = (count.cast("bigint").alias(name) for name, count in counts.items())
        return struct(*fields, ratio.log_ratio(text).alias("log_ratio"))

    metrics = inline(
        array(let(_extract_matches(text, f"{_WORD_CHAR_PATTERN}+"), compute_metrics))
    )
    metrics_df = docs.select("*", metrics)
    metric_names = metrics_df.columns[len(docs.columns) :]
    replaced_cols = (
        docs[name] for name in docs.columns if name.lower() in metric_names
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        metrics_df.drop(*replaced_cols)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _hash_ngrams(text: Column) -> Column:
    """Return the text's unigram hashes followed by its bigram hashes."""

    def append_bigrams(tokens: Column) -> Column:
        left = _drop_last(tokens, 1)
        right = F.slice(tokens, 2, size(tokens))
        return concat(tokens, zip_with(left, right, lambda a, b: F.hash(a, b)))

    return let(
        transform(_extract_matches(text, _TOKEN_PATTERN), lambda token: F.hash(token)),
        append_bigrams,
    )


def _drop_last(items: Column, n: int) -> Column:
    return F.slice(items, 1, greatest(size(items) - n, lit(0)))


def _count_ngrams(docs: DataFrame, buckets: int) -> dict[int, int]:
    """Count n-grams per bucket across all texts, using the same hashes as `_hash_ngrams`.

    Tokens are exploded before hashing because Spark generates code for row expressions but
    interprets higher-order array functions.
    """
    tokens_df = with_columns_no_pushdown(
        docs.select("text"), {"token": _extract_matches(col("text"), _TOKEN_PATTERN)}
    )
    next_tokens = F.slice("token", 2, size("token")).alias("next")
    bigram_hash = when(col("next").isNotNull(), F.hash("token", F.hash("next")))
    ngrams_df = (
        tokens_df.select(inline(arrays_zip("token", next_tokens)))
        .withColumn("token", F.hash("token"))
        .select(explode(array("token", bigram_hash)).alias("ngram"))
        .filter(col("ngram").isNotNull())
    )
    return dict(ngrams_df.groupBy(pmod("ngram", lit(buckets))).count().collect())


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, finding candidates by hash and confirming them by text."""

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*get_window(start)).cast("bigint"), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    windows = transform(_drop_last(words, _WINDOW_WORDS - 1), pack_hash_and_start)
    candidates = _filter_duplicate_keys(windows, lambda packed: shiftright(packed, 32))
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_window), lambda w: w["window"]
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Equal keys must be adjacent once sorted."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (key(get(sorted_items, i + step)) for step in (-1, 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
