"""Lookup joins for accounts, providers, entities and report items.

All are left joins: unmatched rows get nulls, and duplicate lookup keys produce one row per match.
Items match exactly. The other join keys are case-insensitive, and whitespace is never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import upper

from tallyhouse.functions.text import account_key_columns, uppercase_column
from tallyhouse.operators.joins import lookup


def join_accounts(
    df: DataFrame,
    accounts: DataFrame,
    *attributes: Column | str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add attributes from the account register, joining on `entity` and `account_alias`."""
    join_keys = {"entity": upper("entity"), "account_alias": upper("account_alias")}
    return lookup(
        df,
        accounts.select(*account_key_columns(), *attributes),
        join_keys,
        spread_by=spread_by,
    )


@dataclass(frozen=True, eq=False)
class Mappings:
    """The three mapping tables maintained manually by the accounting team."""

    entity_map: DataFrame
    provider_map: DataFrame
    subject_map: DataFrame

    def join_entities(
        self, df: DataFrame, *attributes: str, spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Add entity attributes such as company and group, joining on `entity`."""
        entities = self.entity_map.select(uppercase_column("entity"), *attributes)
        return lookup(df, entities, {"entity": upper("entity")}, spread_by=spread_by)

    def join_providers(self, df: DataFrame) -> DataFrame:
        """Add `provider_code` and `bank_tier`, joining on `provider`."""
        providers = self.provider_map.select(
            uppercase_column("provider"), "provider_code", "bank_tier"
        )
        return lookup(df, providers, {"provider": upper("provider")})

    def join_subjects(self, df: DataFrame) -> DataFrame:
        """Add the three subject levels and `account_code`, joining on `item`."""
        subjects = self.subject_map.select(
            "item", "subject_l1", "subject_l2", "subject_l3", "account_code"
        )
        return lookup(df, subjects, ["item"])
