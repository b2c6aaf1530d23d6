"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Document and token counts are additive: an insert adds its counts, a delete subtracts them, and an
update does both. A batch therefore reads only its own rows and the totals, never the full corpus.
"""

import json
from functools import reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from fragboard.llm.tokens import SharedTokenizer
from fragboard.sources.files import Location
from fragboard.sources.local import create_local_table
from fragboard.workspace import materialize_measured, scratch_scope

TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)

_GROUP_KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens`` for each row.

    A null or empty text has 0 tokens. Duplicate rows are counted separately.
    """
    version = lit(tokenizer.version).alias("tokenizer")
    n_tokens = tokenizer.count("text").alias("n_tokens")
    return docs_df.select("doc_id", "source", "lang", version, n_tokens)


def build_insert_delta(counts_df: DataFrame) -> DataFrame:
    """Build the delta for inserted documents from their `count_tokens` output."""
    return _build_signed_delta(counts_df, 1)


def build_delete_delta(counts_df: DataFrame) -> DataFrame:
    """Build the delta for deleted documents from the counts they were inserted with."""
    return _build_signed_delta(counts_df, -1)


def build_update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build the delta for documents whose count, source, language or tokenizer version changed."""
    return build_delete_delta(before).union(build_insert_delta(after))


class TokenLedger:
    """Versioned token totals stored under ``root``. Supports only one writer at a time.

    Each commit writes a new version of the totals, then atomically points the ``head`` file to it.
    That file also records the batch ID, so a batch is never applied without being marked committed.
    Before ``head`` is overwritten, it is archived in ``batches``, keyed by its batch ID.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Location(spark, root)

    def commit(
        self, batch_id: str | int, delta: DataFrame, *extra_deltas: DataFrame
    ) -> bool:
        """Apply the deltas as one batch, or return False if ``batch_id`` is already committed.

        A null source or language forms its own group, and a null count is treated as 0. A group is
        dropped when its last document is deleted. An empty batch commits as a no-op. A batch that
        subtracts more than a group contains raises ValueError and is not committed.
        """
        if self._commit_of(batch_id):
            return False
        head = self._read(self._root / "head")
        merged_df = (
            reduce(DataFrame.unionByName, (delta, *extra_deltas), self._totals(head))
            .groupBy(*_GROUP_KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs != 0 OR n_tokens != 0")
        )
        version = uuid4().hex
        with scratch_scope():
            invalid_count_expr = count_if(expr("n_docs <= 0 OR n_tokens < 0"))
            totals_df, nb_invalid_groups = materialize_measured(
                merged_df, invalid_count_expr
            )
            if nb_invalid_groups:
                raise ValueError(
                    f"Batch {batch_id} takes off counts that were never added"
                )
            totals_df.write.parquet((self._root / "totals" / version).path)
        if head:
            (self._root / "batches").write_note(
                _get_batch_marker_name(head["batch_id"]), json.dumps(head)
            )
        self._root.write_note(
            "head", json.dumps({"batch_id": str(batch_id), "version": version})
        )
        return True

    def totals(self, after: str | int | None = None) -> DataFrame:
        """Return the latest totals (`TOTALS_SCHEMA`), or the snapshot as of batch ``after``."""
        if after is None:
            return self._totals(self._read(self._root / "head"))
        if commit := self._commit_of(after):
            return self._totals(commit)
        raise KeyError(f"Batch {after} has not been committed")

    def _commit_of(self, batch_id: str | int) -> dict | None:
        head = self._read(self._root / "head")
        if head and head["batch_id"] == str(batch_id):
            return head
        return self._read(self._root / "batches" / _get_batch_marker_name(batch_id))

    def _totals(self, commit: dict | None) -> DataFrame:
        if commit is None:
            return create_local_table(self._spark, TOTALS_SCHEMA)
        version_dir = self._root / "totals" / commit["version"]
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(version_dir.path)

    @staticmethod
    def _read(commit_file: Location) -> dict | None:
        return json.loads(commit_file.read_note()) if commit_file.exists() else None


def _build_signed_delta(counts_df: DataFrame, sign: int) -> DataFrame:
    n_tokens = sign * coalesce(col("n_tokens").cast("bigint"), lit(0))
    n_docs = lit(sign).cast("bigint")
    return counts_df.select(
        *_GROUP_KEYS, n_docs.alias("n_docs"), n_tokens.alias("n_tokens")
    )


def _get_batch_marker_name(batch_id: str | int) -> str:
    return sha256(str(batch_id).encode()).hexdigest()
