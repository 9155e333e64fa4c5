"""Corpus tables and the settings shared by the named queries and the pipeline."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.common.labels import resolve_label_conflicts
from tallyhouse.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from tallyhouse.llm.urls.addresses import ALLOW, BLOCK, UrlRule

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Weights at the start, middle and end of training. They average 5, 2 and 1: the highest-weighted
# sources dominate early, and their share decreases as training progresses.
SCHEDULE_CYCLE = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class CorpusTables:
    """Lazy access to ``<data_dir>/<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """The resolved labels: one (doc_id, good, toxic) row per reviewed document."""
        return resolve_label_conflicts(self._read("labels"))

    @property
    def trusted_ids(self) -> DataFrame:
        """The doc_id of each document labelled as good."""
        return self.labels.filter("good").select("doc_id")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: vec_id and embedding."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """The pages table: page_id, url and html."""
        return self._read("pages")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def plan_default_curriculum(docs: DataFrame) -> DataFrame:
    """Build the curriculum plan with the default schedules, budget and epoch limit."""
    return plan_curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULE_CYCLE), MIX_BUDGET, MAX_EPOCHS
    )
