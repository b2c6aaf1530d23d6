"""Allow or block URLs using host and path rules, matched by hash prefix.

Each URL is expanded into expressions that pair a host suffix with a path prefix. These are joined
to the rules on a prefix of their SHA-256 digests, matches are verified against the full digest, and
the highest-precedence rule applies. Only shapes (host label count, path length) that occur in the
rules are expanded, so the work per URL does not grow with the number of rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    from_json,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from fragboard.llm.columns import let
from fragboard.operators.skew import SaltedLookup, expand_copies
from fragboard.workspace import materialize_measured

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 64 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 160


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains if its path is a prefix of the URL's
    path. A null rule path is treated as empty, and rules without a host are ignored. The longest
    rule takes precedence, with ties broken by block over allow, then by the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Duplicate rows and rows with a null ID
    are preserved, and either input may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    rule_table = _RuleTable(rules, prefix_bytes)
    url = coalesce("url", lit(""))
    urls_df = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    digests = rule_table.expressions(col("host"), col("path"))
    exploded_df = urls_df.select(
        "*", posexplode_outer(digests).alias("expression_no", "digest")
    )
    matching_rules = F.filter("rules", lambda rule: rule["digest"] == col("digest"))
    classified_df = (
        rule_table.attach(exploded_df)
        .groupBy(*urls_df.columns)
        .agg(
            F.max(array_max(matching_rules)).alias("winner"),
            count_if(coalesce("expression_no", lit(0)) == 0).alias("nb_copies"),
        )
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return expand_copies(classified_df).select(*urls_df.columns, "winner.rule", verdict)


class _RuleTable:
    """Rules indexed by hash prefix. The field order of the rule struct determines precedence."""

    def __init__(self, rules: DataFrame, prefix_bytes: int):
        self._prefix = (
            coalesce("digest", lit(b"")).substr(1, prefix_bytes).alias("prefix")
        )
        host = _lower_ascii(col("host"))
        path = coalesce("path", lit(""))
        verdict_error = raise_error(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}"))
        verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
            verdict_error
        )
        hashed_df = rules.filter(col("host") != "").select(
            (length(host) + length(path)).alias("length"),
            verdict.alias("verdict"),
            _count_host_labels(host).alias("nb_labels"),
            length(path).alias("path_length"),
            concat(host, path).alias("rule"),
            _hash_host_path(host, path).alias("digest"),
        )
        stats = struct(
            collect_set(struct("nb_labels", "path_length")).alias("shapes"),
            F.sum(octet_length("rule") + _BYTES_PER_RULE).alias("nb_bytes"),
        )
        hashed_df, stats = materialize_measured(hashed_df.distinct(), stats)
        self._shapes = ",".join(
            f"[{nb_labels},{path_length}]"
            for nb_labels, path_length in sorted(stats[0])
        )
        self._is_small = (stats[1] or 0) <= MAX_BROADCAST_BYTES
        bucket_rules = collect_list(struct(*hashed_df.columns)).alias("rules")
        self._by_prefix = hashed_df.groupBy(self._prefix).agg(bucket_rules)

    def expressions(self, host: Column, path: Column) -> Column:
        """Return the digests of a URL's expressions, one per rule shape it is long enough for."""
        shapes = from_json(lit(f"[{self._shapes}]"), "array<array<int>>")
        applicable_shapes = let(
            array(_count_host_labels(host), length(path)),
            lambda url_shape: F.filter(
                shapes,
                lambda shape: (shape[0] <= url_shape[0]) & (shape[1] <= url_shape[1]),
            ),
        )

        def hash_expression(shape: Column) -> Column:
            host_suffix = call_function("substring_index", host, lit("."), -shape[0])
            return _hash_host_path(host_suffix, left(path, shape[1]))

        return transform(applicable_shapes, hash_expression)

    def attach(self, expressions_df: DataFrame) -> DataFrame:
        """Left-join each expression to the ``rules`` that share its hash prefix.

        If the rules are too large to broadcast, use a salted join: most URLs share a few
        expressions, which skews the join key.
        """
        expressions_df = expressions_df.select("*", self._prefix)
        if self._is_small:
            return expressions_df.join(broadcast(self._by_prefix), "prefix", "left")
        lookup_df = (
            expressions_df.groupBy("prefix")
            .count()
            .join(self._by_prefix, "prefix", "left")
        )
        salted_df = expressions_df.withColumn(
            "salt", xxhash64("page_id", "host", "path")
        )
        return SaltedLookup(lookup_df, ["prefix"], weight="count").attach(
            salted_df, spread="salt"
        )


def _hash_host_path(host: Column, path: Column) -> Column:
    """Hash host and path joined by a slash, a safe delimiter since URL hosts never contain one."""
    return unhex(sha2(concat(host, lit("/"), path), 256))


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
