"""Access to a text corpus stored as Parquet tables, and to the models fitted on it."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from fragboard.llm.quality_classifier import QualityClassifier
from fragboard.llm.secret_scan import SecretScanner
from fragboard.llm.sequence_packing import SequencePacker
from fragboard.llm.starter_findings import generate_synthetic_findings
from fragboard.llm.tokens import SharedTokenizer

TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Flag the third of documents whose labels are held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


class Corpus:
    """The tables in ``data_dir``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def documents(self) -> DataFrame:
        """Corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._table("benchmark")

    @cached_property
    def training_labels(self) -> DataFrame:
        """Labels for the training split, excluding held-out rows: ``doc_id`` and ``quality``."""
        return self._table("labels").select("doc_id", "quality").filter(~is_held_out())

    def tokenizer(self) -> SharedTokenizer:
        return SharedTokenizer.load(self._spark, TOKENIZER_FILE)

    def packer(self) -> SequencePacker:
        return SequencePacker(self.tokenizer())

    def quality_classifier(self) -> QualityClassifier:
        return QualityClassifier.fit(self.documents, self.training_labels)

    def secret_scanner(self) -> SecretScanner:
        return SecretScanner.fit(generate_synthetic_findings(self._spark))

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")
