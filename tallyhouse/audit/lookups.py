"""Checks for missing and duplicate keys in the lookup tables used by the views.

Facts are aggregated by key before any join, so even a skewed key with a third of all rows becomes one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    substring,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.text import account_key_columns, uppercase_column
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.mappings import Mappings
from tallyhouse.schemas import ACCOUNT_KEY, BALANCES, LEDGER, REPORT, Fact
from tallyhouse.session import get_shuffle_partitions

_TYPED_IS_LONGER, _TYPED_IS_SHORTER = -1, 0
_DIGEST_LENGTH = 64


@dataclass(frozen=True, eq=False)
class _LookupSpec:
    """A lookup table, the tables that reference it, and its join key: `entity`, `key_value` or both."""

    name: str
    table: DataFrame
    users: Iterable[DataFrame]
    key_value: Column
    key: tuple[str, ...]

    def keys_of(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        key_exprs = {
            "entity": uppercase_column("entity"),
            "key_value": self.key_value.alias("key_value"),
        }
        return df.select(*(key_exprs[name] for name in columns))

    def uses(self, columns: Iterable[str], count_col: str) -> DataFrame:
        keys = union_by_name(self.keys_of(df, columns) for df in self.users)
        return keys.groupBy(*columns).agg(count("*").alias(count_col))


def _build_lookup_specs(
    facts: Mapping[Fact, DataFrame], accounts: DataFrame, mappings: Mappings
) -> list[_LookupSpec]:
    account_facts = [facts[LEDGER], facts[BALANCES]]
    return [
        _LookupSpec(
            "entity",
            mappings.entity_map,
            facts.values(),
            lit(None).cast("string"),
            ("entity",),
        ),
        _LookupSpec(
            "account",
            accounts,
            account_facts,
            upper("account_alias"),
            ("entity", "key_value"),
        ),
        _LookupSpec(
            "item", mappings.subject_map, [facts[REPORT]], col("item"), ("key_value",)
        ),
        _LookupSpec(
            "provider",
            mappings.provider_map,
            [accounts],
            upper("provider"),
            ("key_value",),
        ),
    ]


def find_unmapped_keys(
    facts: Mapping[Fact, DataFrame], accounts: DataFrame, mappings: Mappings
) -> DataFrame:
    """Find each entity's keys that are missing from a lookup table, with the number of rows left with nulls."""

    def find_unmatched(spec: _LookupSpec) -> DataFrame:
        reference_counts = spec.uses(("entity", "key_value"), "row_count")
        known_keys = spec.keys_of(spec.table, spec.key).distinct()
        missing = lookup(
            reference_counts,
            known_keys,
            spec.key,
            "anti",
            spread_by=() if "entity" in spec.key else ["entity"],
        )
        return missing.select(lit(spec.name).alias("lookup"), "*")

    return union_by_name(
        map(find_unmatched, _build_lookup_specs(facts, accounts, mappings))
    )


def find_duplicate_lookup_keys(
    facts: Mapping[Fact, DataFrame], accounts: DataFrame, mappings: Mappings
) -> DataFrame:
    """Find duplicate lookup keys, with the number of rows that their join fan-out adds to the views."""

    def find_duplicates(spec: _LookupSpec) -> DataFrame:
        grouped_keys = spec.keys_of(spec.table, spec.key).dropna().groupBy(*spec.key)
        duplicates = grouped_keys.agg(count("*").alias("copies")).filter(
            col("copies") > 1
        )
        reference_counts = duplicates.join(
            spec.uses(spec.key, "referring_rows"), list(spec.key), "left"
        )
        return reference_counts.withColumn("lookup", lit(spec.name))

    return (
        union_by_name(
            map(find_duplicates, _build_lookup_specs(facts, accounts, mappings))
        )
        .fillna({"referring_rows": 0})
        .withColumn("extra_rows", col("referring_rows") * (col("copies") - 1))
        .select(
            "lookup", "entity", "key_value", "copies", "referring_rows", "extra_rows"
        )
    )


def alias_suggestions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each unregistered ledger alias, suggest a registered alias of the same entity at edit distance 1.

    Aliases are never compared pairwise. Both sides are expanded into match keys such that two aliases
    share exactly one key if they differ by one character. Registered aliases are aggregated by key
    before the join, so the cost is linear rather than quadratic in the number of aliases.
    """
    registered = (
        accounts.dropna(subset="account_alias")
        .select(*account_key_columns())
        .distinct()
    )
    alias_counts = (
        ledger.dropna(subset="account_alias")
        .groupBy(*account_key_columns())
        .agg(count("*").alias("entries"))
    )
    unregistered = alias_counts.join(registered, list(ACCOUNT_KEY), "anti")

    join_keys = ["entity", "slot", "rest"]
    candidates = (
        _build_fuzzy_match_keys(
            registered, shortened=_TYPED_IS_SHORTER, whole=_TYPED_IS_LONGER
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("candidates"), F.min("account_alias").alias("suggestion"))
    )
    return (
        _build_fuzzy_match_keys(
            unregistered, shortened=_TYPED_IS_LONGER, whole=_TYPED_IS_SHORTER
        )
        .join(candidates, join_keys, "left")
        .groupBy(*ACCOUNT_KEY, "entries")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("suggestion").alias("suggestion"),
        )
        .fillna({"candidates": 0})
    )


def _build_fuzzy_match_keys(
    aliases: DataFrame, shortened: int, whole: int
) -> DataFrame:
    """Expand each alias into (slot, rest) keys for matching at edit distance 1.

    Substitutions match on the character position and the rest of the alias. Insertions and deletions
    match one side's deletion variant (slot `shortened`) to the other's full alias (slot `whole`). Only
    the first character of a repeated run is deleted, since all give the same variant. Long variants are
    hashed so that a memo pasted into the alias column isn't shuffled once per character.
    """
    alias = col("account_alias")
    position = col("position")
    deletion_variant = overlay(alias, lit(""), position, 1)
    is_run_start = (position == 1) | (
        substring(alias, position, 1) != substring(alias, position - 1, 1)
    )
    slots = (
        when(position == 0, array(lit(whole)))
        .when(is_run_start, array(position, lit(shortened)))
        .otherwise(array(position))
    )
    # Repartition because tasks are sized by their input, which is much smaller than the exploded output.
    # Rehashing the key stops Spark from optimizing this shuffle away as redundant.
    return (
        aliases.repartition(
            get_shuffle_partitions(aliases.sparkSession), xxhash64(*ACCOUNT_KEY)
        )
        .withColumn("position", explode(sequence(lit(0), length(alias))))
        .withColumn("rest", when(position == 0, alias).otherwise(deletion_variant))
        .withColumn(
            "rest",
            when(length("rest") < _DIGEST_LENGTH, col("rest")).otherwise(
                sha2("rest", 256)
            ),
        )
        .withColumn("slot", explode(slots))
        .drop("position")
    )
