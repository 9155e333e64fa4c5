"""Table layout of the warehouse directory, where jobs store the consolidated accounting data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.schemas import FACTS, Fact
from tallyhouse.sources.storage import claim_output_dir
from tallyhouse.sources.tables import PartitionedTable, Table


class Warehouse:
    """Open- and closed-tier tables for each fact, partitioned by month, plus supporting tables.

    Attributes:
        accounts: Latest snapshot of the account register.
        register_errors: Read errors from the last register-only refresh.
        load_errors: Read and conversion errors from the last load of each month.
        alerts: Workbooks with missing data at the last daily refresh.
        refresh_state: High-water mark of the modification times of workbooks loaded into the open tier.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = claim_output_dir(spark, root)
        self.accounts = Table(self.root / "account_register", schemas.ACCOUNT_REGISTER)
        self.register_errors = Table(self.root / "register_errors", schemas.LOAD_ERRORS)
        self.load_errors = PartitionedTable(
            self.root / "load_errors", schemas.LOAD_ERRORS
        )
        self.alerts = Table(self.root / "alerts", schemas.ALERTS)
        self.refresh_state = Table(self.root / "refresh_state", schemas.REFRESH_STATE)

    def table(self, fact: Fact, tier: str) -> PartitionedTable:
        """Return the table for one tier of a fact, with original and converted amounts."""
        return PartitionedTable(self.root / fact.name / f"tier={tier}", fact.schema)

    def both_tiers(self, fact: Fact) -> Table:
        """Return both tiers of a fact as a single table with a `tier` partition column."""
        return Table(
            self.root / fact.name,
            {**fact.schema, "tier": "string"},
            folders_by=["tier", "period"],
        )

    def missing_rates(self, fact: Fact, tier: str) -> PartitionedTable:
        """Return the table tracking nulls caused by missing rates or overflow in each month's last conversion."""
        return PartitionedTable(
            self.all_missing_rates(fact).location / f"tier={tier}",
            schemas.MISSING_RATES,
        )

    def all_missing_rates(self, fact: Fact) -> Table:
        """Return a fact's `missing_rates` for both tiers as a single table with a `tier` partition column."""
        schema = {**schemas.MISSING_RATES, "tier": "string"}
        return Table(
            self.root / "missing_rates" / fact.name,
            schema,
            folders_by=["tier", "period"],
        )

    def read(
        self, facts: Iterable[Fact] = FACTS, tier: str | None = None
    ) -> dict[Fact, DataFrame]:
        """Read each fact from the given tier, or by default from both tiers with a `tier` column."""
        return {
            fact: (self.table(fact, tier) if tier else self.both_tiers(fact)).read()
            for fact in facts
        }
