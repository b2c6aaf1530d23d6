"""Test URL classification against brute-force rule matching. The test URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from fragboard.llm import queries, url_filter
from fragboard.llm.__main__ import main
from fragboard.llm.url_filter import RULE_SCHEMA, classify_urls
from fragboard.sources.local import create_local_table
from tests.llm.corpora import read_rows, with_conflicting_columns, write_corpus
from tests.support import collect_row_counts

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/a#b?c",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org./es/",
    "http://.example.org/en/19",
    "http://user@example.org:80/es/",
    "http://İÄ.COM/de/\n://x.org/",
    "a?b://org/",
    "http://" + "a." * 20_000 + "com/de/" + "x/" * 20_000,
]


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def compute_expected_url_decision(page_id, url, rules, default="allow") -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    valid_rules = [
        (decision, lower_ascii(suffix), prefix or "")
        for decision, suffix, prefix in rules
        if suffix
    ]
    matching_rules = [
        (
            len(suffix + prefix),
            decision == "block",
            len(suffix),
            suffix + prefix,
            decision,
        )
        for decision, suffix, prefix in valid_rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, default))[-2:]


def test_sample_decisions_match_brute_force(spark, sample_dir):
    pages = read_rows(sample_dir, "pages", "page_id", "url")
    expected = Counter(
        compute_expected_url_decision(*page, queries.URL_RULES) for page in pages
    )
    assert collect_row_counts(queries.url_verdicts(spark, sample_dir)) == expected
    assert len({row[3] for row in expected}) == 6


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_many_rules_with_colliding_prefixes(
    spark, monkeypatch, tiny_shards, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(300)
    ]
    rules += [
        *queries.URL_RULES * 2,
        ("allow", "Example.ORG", None),
        ("block", None, "/"),
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(generate_host_and_path(6)) for _ in range(500)
    ]
    pages = [
        *enumerate(urls),
        *[(7, urls[7])] * 9,
        (None, urls[6]),
        (None, None),
        (None, None),
    ]

    pages_df = with_conflicting_columns(create_local_table(spark, PAGE_SCHEMA, pages))
    result_df = classify_urls(
        pages_df, create_local_table(spark, RULE_SCHEMA, rules), "block", prefix_bytes=1
    )
    assert collect_row_counts(result_df) == Counter(
        compute_expected_url_decision(*page, rules, "block") for page in pages
    )


def test_uses_default_decision_without_rules(spark):
    pages_df = create_local_table(spark, PAGE_SCHEMA, [(1, "http://a.org/")])
    result_df = classify_urls(pages_df, create_local_table(spark, RULE_SCHEMA))
    assert result_df.collect() == [(1, "a.org", "/", None, "allow")]


def test_rejects_rule_with_unknown_decision(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        rules_df = create_local_table(spark, RULE_SCHEMA, [("deny", "org", "/")])
        classify_urls(create_local_table(spark, PAGE_SCHEMA), rules_df)


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "http://a.com/de/", None)])
    main(["url_verdicts", "--data", data_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.collect() == [(1, "a.com", "/de/", "com/de/", "block")]
