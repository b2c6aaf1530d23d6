"""Credential detection in pure Spark SQL.

A high-recall regex extracts candidates, and a random forest filters out false positives such as
digests, ids, identifiers and placeholders. The forest is trained with MLlib and applied as a single
SQL expression, so a scan is a projection that needs no shuffle and runs entirely in the JVM.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    floor,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fragboard.llm.columns import let
from fragboard.llm.secret_features import build_candidate_features
from fragboard.llm.training import bounded_sample
from fragboard.workspace import materialize_counted, scratch_scope

MAX_FINDINGS = 50_000
PLACEHOLDER = "<SECRET>"

_CONTEXT_CHARACTERS = 48
_FINDING_FIELDS = ("value", "before", "after", "path")

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----"
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,48}-----"
)
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]{4,}+(?=@)"
_QUOTED_VALUE_PATTERN = r"""(?<=["'])(?<=[=:>][ \t]{0,2}["'])[^\s"']{8,}+"""
_BARE_VALUE_PATTERN = r"""(?<=[=:][ \t]{0,2})[\w+][^\s"'<>(),;&]{6,}[^\s"'<>(),;&.]"""
_LONG_TOKEN_PATTERN = (
    r"(?<![_+/.-])(?=[\w+/.-]{20})(?=.[a-z_+/.-]*+[A-Z0-9])"
    r"""[\w+/-]++(?:\.[\w+/-]++)*+(?:={1,2}+(?![\w"'+/]))?"""
)
_SECRET_PATTERNS = (
    _PRIVATE_KEY_PATTERN,
    _URL_PASSWORD_PATTERN,
    _QUOTED_VALUE_PATTERN,
    _BARE_VALUE_PATTERN,
    _LONG_TOKEN_PATTERN,
)
_CANDIDATE_PATTERN = f"(?<![a-zA-Z0-9])(?:{'|'.join(_SECRET_PATTERNS)})"

_NODE_TYPE = (
    "struct<feature: int, threshold: double, low: int, high: int, vote: double>"
)


class TreeNode(NamedTuple):
    """Tree node: go to ``low`` if feature <= ``threshold``, else ``high``. Leaves self-loop."""

    feature: int
    threshold: float
    low: int
    high: int
    vote: float


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its fraction of tree votes reaches ``threshold``."""

    trees: tuple[list[TreeNode], ...]
    depth: int
    threshold: float = 0.5

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = MAX_FINDINGS,
        num_trees: int = 15,
        max_depth: int = 8,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on at most ``max_findings`` rows of `scan` output labelled with ``is_secret``.

        Rows with a null value or label are dropped, other nulls become empty strings, and
        duplicate rows count once. Raises ValueError if no rows remain.
        """
        labelled_df = findings.select(*_FINDING_FIELDS, "is_secret")
        labelled_df = labelled_df.dropna(subset=["value", "is_secret"]).fillna("")
        train_df = bounded_sample(labelled_df, max_findings, seed).select(
            let(struct(*_FINDING_FIELDS), _build_feature_array).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        train_df, num_examples = materialize_counted(train_df)
        if not num_examples:
            raise ValueError("There is no labelled finding")
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(train_df.withColumn("features", array_to_vector("features")))
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(tuple(map(_parse_tree, tree_dumps)), max_depth)

    def scan(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return one row per candidate found in ``text``; ``path`` names the file path column.

        The output has ``doc_id``, ``start`` and ``end`` as zero-based code point offsets, the
        ``value``, its ``before`` and ``after`` context, ``path``, the vote fraction as ``score``,
        and ``is_secret``. Null or empty text has no candidates, a null path becomes an empty
        string, and duplicate rows produce duplicate findings.
        """

        def add_end_offsets(gaps: Column, findings: Column) -> Column:
            span_lengths = transform(
                findings, lambda f, i: length(gaps[i]) + length(f["value"])
            )
            return zip_with(
                findings,
                _prefix_sums(span_lengths),
                lambda f, end: f.withField("end", end),
            )

        scored_findings = self._judge(
            col("text"), col(path), add_end_offsets, lit(None)
        )
        return docs.select("doc_id", inline(scored_findings)).select(
            "doc_id",
            (col("end") - length("value")).cast("bigint").alias("start"),
            col("end").cast("bigint"),
            *_FINDING_FIELDS,
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def redact(
        self, text: Column, path: Column, placeholder: str = PLACEHOLDER
    ) -> Column:
        """Replace each secret with ``placeholder``. Null or secret-free text is unchanged."""

        def build_redacted_text(gaps: Column, findings: Column) -> Column:
            def redact_segment(gap: Column, finding: Column) -> Column:
                masked = when(finding["score"] >= self.threshold, placeholder)
                return concat_ws("", gap, masked.otherwise(finding["value"]))

            return concat_ws("", zip_with(gaps, findings, redact_segment))

        return self._judge(text, path, build_redacted_text, text)

    def _judge(
        self,
        text: Column,
        path: Column,
        build_result: Callable[[Column, Column], Column],
        default: Column,
    ) -> Column:
        """Score candidates and return ``build_result(gaps, findings)``, or ``default`` if none.

        ``gaps`` holds the text segments around the candidates, and ``findings`` holds the
        candidates with their scores.
        """
        path = coalesce(path.cast("string"), lit(""))

        def add_score(finding: Column) -> Column:
            return finding.withField(
                "score", let(_build_feature_array(finding), self._share_of_votes)
            )

        def score_candidates(values: Column, gaps: Column) -> Column:
            def build_finding(value: Column, i: Column) -> Column:
                preceding_text = concat_ws("", get(values, i - 1), gaps[i])
                before = right(preceding_text, lit(_CONTEXT_CHARACTERS))
                after = left(gaps[i + 1], lit(_CONTEXT_CHARACTERS))
                fields = zip(_FINDING_FIELDS, (value, before, after, path))
                return struct(*(field.alias(name) for name, field in fields))

            findings = transform(transform(values, build_finding), add_score)
            return let(findings, lambda findings: build_result(gaps, findings))

        def score_or_default(values: Column) -> Column:
            result = let(
                F.split(text, _CANDIDATE_PATTERN),
                lambda gaps: score_candidates(values, gaps),
            )
            return when(size(values) > 0, result).otherwise(default)

        return let(
            regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), score_or_default
        )

    def _share_of_votes(self, features: Column) -> Column:
        forest_json = json.dumps(
            [[node._asdict() for node in tree] for tree in self.trees]
        )
        forest = from_json(lit(forest_json), f"array<array<{_NODE_TYPE}>>")

        def predict(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = features[node["feature"]] <= node["threshold"]
                return tree[when(is_low, node["low"]).otherwise(node["high"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)["vote"]

        return aggregate(forest, lit(0.0), lambda acc, tree: acc + predict(tree)) / len(
            self.trees
        )


def _build_feature_array(finding: Column) -> Column:
    return array(*build_candidate_features(finding).values())


def _parse_tree(outline: Iterator[str], number: int = 0) -> list[TreeNode]:
    """Parse the next subtree from MLlib's debug string lines, indexing nodes from ``number``."""
    line = next(outline)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return [
            TreeNode(0, 0.0, number, number, vote=float(line.partition("Predict:")[2]))
        ]
    left_subtree = _parse_tree(outline, number + 1)
    next(outline)
    node = TreeNode(
        int(split[1]),
        float(split[2]),
        number + 1,
        number + 1 + len(left_subtree),
        vote=0.0,
    )
    return [node, *left_subtree, *_parse_tree(outline, node.high)]


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, as appending one at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def accumulate(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, add_shifted
        )

    return let(numbers, accumulate)
