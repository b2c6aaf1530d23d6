"""Queries that run each operator on a full `Corpus`, as ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lower, lpad, sha2, size

from fragboard.llm.corpus import Corpus, is_held_out
from fragboard.llm.decontamination import measure_contamination
from fragboard.llm.html_extraction import MainTextExtractor
from fragboard.llm.language_id import LanguageIdentifier
from fragboard.llm.positional_index import PositionalIndex
from fragboard.llm.quality_classifier import THRESHOLD
from fragboard.llm.quality_rules import NgramRatio, apply_rules
from fragboard.llm.sequence_packing import explode_chunks
from fragboard.llm.simhash import find_near_duplicate_groups
from fragboard.llm.starter_pages import generate_synthetic_pages
from fragboard.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from fragboard.operators.skew import broadcast_if_small
from fragboard.sources.local import create_local_table
from fragboard.workspace import materialize_result

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a good rating, training without held-out labels."""
    corpus = Corpus(spark, data_dir)
    score = corpus.quality_classifier().score("text").alias("score")
    scored_df = corpus.documents.select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    return classify_urls(
        Corpus(spark, data_dir).pages, create_local_table(spark, RULE_SCHEMA, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using texts rated good as the trusted set."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    good_ids_df = corpus.training_labels.filter(col("quality") == 1).select("doc_id")
    trusted_df = docs.join(broadcast_if_small(good_ids_df), "doc_id", "left_semi")
    return apply_rules(docs, NgramRatio.fit(docs, trusted_df)).drop("text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, training without held-out documents."""
    docs = Corpus(spark, data_dir).documents
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out())).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("answer")
    )
    return predictions_df.select("doc_id", "held_out", "answer.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    text = (
        MainTextExtractor.fit(generate_synthetic_pages(spark))
        .main_text("html")
        .alias("text")
    )
    extracted_df = Corpus(spark, data_dir).pages.select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    corpus = Corpus(spark, data_dir)
    return explode_chunks(corpus.packer().pack(corpus.documents)).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    corpus = Corpus(spark, data_dir)
    report_df = materialize_result(
        lambda: measure_contamination(
            PositionalIndex.build(corpus.documents), corpus.benchmark
        )
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate secret's offsets and prediction, with a digest in place of its value."""
    corpus = Corpus(spark, data_dir)
    findings_df = corpus.secret_scanner().scan(corpus.documents)
    digest = sha2("value", 256).alias("value_sha256")
    return findings_df.select("doc_id", "start", "end", digest, "score", "is_secret")
