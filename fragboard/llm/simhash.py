"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fragboard.llm.columns import document_join_condition, select_keyed_texts
from fragboard.llm.pivots import PivotSearch
from fragboard.llm.tasks import prepare_python_tasks
from fragboard.operators.components import connected_components
from fragboard.operators.skew import SaltedLookup, broadcast_if_small
from fragboard.workspace import materialize, materialize_counted, materialize_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit ``fingerprint``.

    Words are split on ASCII whitespace, with A-Z lowercased. Each window of ``shingle_words`` words
    is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set
    if it is set in more than half of the hashes, so ties give 0, as does null or blank text.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        simhashes = [
            _compute_simhash(_generate_shingles(text.as_py(), shingle_words))
            for text in encoded
        ]
        return pa.array(np.frombuffer(b"".join(simhashes), np.int64))

    prepare_python_tasks(docs.sparkSession)
    return (
        select_keyed_texts(docs)
        .withColumn("fingerprint", fingerprint("text"))
        .drop("text")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``fingerprint``,
    ``component_id`` (the group's minimum id, null only if all ids are null) and
    ``component_fingerprint`` (its minimum fingerprint, which identifies the group even when ids are
    not unique). Texts without words all have fingerprint 0, which is matched like any other. Empty
    input gives an empty result.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    search = PivotSearch(max_distance)

    def build_groups() -> DataFrame:
        fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("nb_docs")
            )
        )
        components_df = connected_components(materialize(search.links(distinct_df)))
        labelled_df = _label_components(
            distinct_df, components_df.withColumnRenamed("node", "fingerprint")
        )
        groups_df = SaltedLookup(labelled_df, ["fingerprint"], weight="nb_docs").attach(
            fingerprints_df, spread="doc_id"
        )
        return groups_df.select(
            *fingerprints_df.columns, "component_id", "component_fingerprint"
        )

    return materialize_result(build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum id is kept; a null id is kept only if the group has no non-null id.
    Ties on id are broken by hashes of the row values. ``docs`` is scanned more than once.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    min_id_df = groups_df.filter(has_min_id)
    ties_df, num_ties = materialize_counted(
        min_id_df.groupBy("component_fingerprint", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("nb_rows"))
        .filter(col("nb_rows") > 1)
    )

    def join_docs(how: str, keys_df: DataFrame) -> DataFrame:
        keys_df = broadcast_if_small(keys_df.select("doc_id", "text_hash").distinct())
        return docs.join(keys_df, document_join_condition(docs, keys_df), how)

    duplicates_df = groups_df.filter(~has_min_id)
    if not num_ties:
        return join_docs("anti", duplicates_df)
    tied_rows_df = min_id_df.join(ties_df, "component_fingerprint", "semi")
    row_struct = struct("*")
    grouped_ties = join_docs("semi", ties_df).groupBy("doc_id", xxhash64("text"))
    resolved_ties_df = grouped_ties.agg(
        min_by(row_struct, xxhash64(to_json(row_struct))).alias("row")
    )
    return join_docs("anti", duplicates_df.unionByName(tied_rows_df)).union(
        resolved_ties_df.select("row.*")
    )


def _label_components(distinct_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Label each fingerprint with the minimum id and minimum fingerprint of its component."""
    linked_df = materialize(distinct_df.join(components_df, "fingerprint"))
    labels_df = linked_df.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.min("fingerprint").alias("component_fingerprint"),
        count("*").alias("nb_members"),
    )
    members_df = linked_df.select("fingerprint", "component")
    labelled_df = SaltedLookup(labels_df, ["component"], weight="nb_members").attach(
        members_df, spread="fingerprint"
    )
    return distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint",
        "nb_docs",
        coalesce("component_id", "first_id").alias("component_id"),
        coalesce("component_fingerprint", "fingerprint").alias("component_fingerprint"),
    )


def _generate_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return map(b" ".join, zip(*shifted))


def _compute_simhash(shingles: Iterator[bytes]) -> bytes:
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
