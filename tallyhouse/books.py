"""Read input tables by name from a directory of Parquet data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.operators.conversion import Rates
from tallyhouse.operators.facts import prepare_for_conversion
from tallyhouse.operators.mappings import Mappings
from tallyhouse.schemas import FACTS, Fact, Schema, to_ddl
from tallyhouse.sources.streams import file_stream


@dataclass(frozen=True)
class AccountingTables:
    """Lazy access to ``<data_dir>/<table>.parquet``. A table that a query doesn't use may be absent."""

    spark: SparkSession
    data_dir: str

    def read_table(self, name: str, schema: Schema) -> DataFrame:
        """Read a table with an explicit schema to avoid schema inference from Parquet footers."""
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream_table(self, name: str, schema: Schema) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        # The file stream source requires a directory or a glob, so use a glob to support single-file tables.
        return file_stream(self.spark, schema).parquet(
            f"{self.data_dir}/{{{name}.parquet}}"
        )

    def stored(self, fact: Fact) -> DataFrame:
        """Read both tiers of a fact table, with amounts in each entity's local currency."""
        return self.read_table(fact.source, fact.source_schema)

    def stream(self, fact: Fact) -> DataFrame:
        """Read a fact table as a streaming DataFrame."""
        return self.stream_table(fact.source, fact.source_schema)

    def facts(
        self, facts: Iterable[Fact] = FACTS, tier: str | None = None
    ) -> dict[Fact, DataFrame]:
        """Read the given fact tables, optionally filtered to one tier."""
        tier_filter = col("tier") == tier if tier else lit(True)
        return {fact: self.stored(fact).filter(tier_filter) for fact in facts}

    def converted(self, fact: Fact) -> DataFrame:
        """Return both tiers of a fact table in warehouse format, with memos parsed and amounts converted."""
        return self.rates.convert(
            prepare_for_conversion(fact, self.stored(fact)), fact.converted
        )

    @property
    def ledger(self) -> DataFrame:
        """The ledger table, with one row per entry."""
        return self.stored(schemas.LEDGER)

    @property
    def balances(self) -> DataFrame:
        """The balances table, with one row per account and day."""
        return self.stored(schemas.BALANCES)

    @property
    def report(self) -> DataFrame:
        """The daily report table, with one row per line item and day."""
        return self.stored(schemas.REPORT)

    @property
    def operations(self) -> DataFrame:
        """The operations table, with one row per business volume record."""
        return self.stored(schemas.OPERATIONS)

    @property
    def accounts(self) -> DataFrame:
        """The account register, with one row per bank or provider account."""
        return self.read_table("account_register", schemas.ACCOUNT_REGISTER)

    @property
    def workbook_files(self) -> DataFrame:
        """The files in the shared folder, one row per file."""
        return self.read_table("workbook_files", schemas.WORKBOOK_FILES)

    @property
    def sheet_rows(self) -> DataFrame:
        """The data rows of workbooks that arrive already decoded."""
        return self.read_table("sheet_rows", schemas.SHEET_ROWS)

    @property
    def close_log(self) -> DataFrame:
        """The close log, with one row per attempt to load a month into history."""
        return self.read_table("close_log", schemas.CLOSE_LOG)

    @cached_property
    def rates(self) -> Rates:
        """The lookup tables for entity currencies and monthly exchange rates."""
        return self.read_rates()

    def read_rates(self) -> Rates:
        """Read the rate tables, bypassing the cached `rates` so long-running jobs pick up changes."""
        return Rates(
            entity_currency=self.read_table("entity_currency", schemas.ENTITY_CURRENCY),
            fx_rates=self.read_table("fx_rates", schemas.FX_RATES),
        )

    @cached_property
    def mappings(self) -> Mappings:
        """The mapping tables for entities, providers and report items."""
        return Mappings(
            entity_map=self.read_table("entity_map", schemas.ENTITY_MAP),
            provider_map=self.read_table("provider_map", schemas.PROVIDER_MAP),
            subject_map=self.read_table("subject_map", schemas.SUBJECT_MAP),
        )
