"""Sync of closed history and the account register to the reporting database, using its exchange rates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse import schemas
from tallyhouse.functions.numbers import total
from tallyhouse.operators.conversion import Rates
from tallyhouse.operators.facts import prepare_for_conversion, union_by_name
from tallyhouse.operators.mappings import Mappings
from tallyhouse.plans.converting import conversion_gaps
from tallyhouse.plans.publishing import DATASETS
from tallyhouse.reports.views import build_fact_view
from tallyhouse.schemas import CLOSED, FACTS, Fact
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import ScratchDir, checkpoint
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

REGISTER_TABLE = "account_register"
GAPS_TABLE = "closed_missing_rates"

_LOOKUPS = {
    Rates: {"entity_currency": schemas.ENTITY_CURRENCY, "fx_rates": schemas.FX_RATES},
    Mappings: {
        "entity_map": schemas.ENTITY_MAP,
        "provider_map": schemas.PROVIDER_MAP,
        "subject_map": schemas.SUBJECT_MAP,
    },
}


def copy_lookups(rates: Rates, mappings: Mappings, database: Database) -> None:
    """Seed a database with the five lookup tables. From then on they are maintained there."""
    for lookups in (rates, mappings):
        for name in _LOOKUPS[type(lookups)]:
            database.refresh(name, getattr(lookups, name))


def fetch_lookups(database: Database, output_dir: Location) -> None:
    """Export the database's five lookup tables to Parquet, as input tables for the warehouse jobs."""
    for table_schemas in _LOOKUPS.values():
        for name, schema in table_schemas.items():
            Table(output_dir / f"{name}.parquet", schema).overwrite(database.read(name))


def read_lookups(
    lookup_cls: type[Rates | Mappings], database: Database, scratch: ScratchDir
) -> Rates | Mappings:
    """Snapshot the database's current rates or mappings, so that the whole run reads the same version."""
    tables = {
        name: database.read(name).select(*schema)
        for name, schema in _LOOKUPS[lookup_cls].items()
    }
    return lookup_cls(**{name: scratch.save(df) for name, df in tables.items()})


def sync_history(
    facts: Mapping[Fact, DataFrame], accounts: DataFrame, database: Database
) -> None:
    """Load each fact's closed months into its history table and fully refresh the account register table.

    Original amounts are converted at the database's rates, and anything that can't be converted is
    listed in `GAPS_TABLE`. Other months, the open tables and the lookup tables are not modified.
    """
    closed_facts = {
        fact: df.filter(col("tier") == CLOSED) for fact, df in facts.items()
    }
    with ScratchDir(database.spark) as scratch:
        rates = read_lookups(Rates, database, scratch)
        rates.validate()

        def sync_fact(fact: Fact) -> None:
            converted = rates.convert(
                prepare_for_conversion(fact, closed_facts[fact]), fact.converted
            )
            database.replace_months(history_table_name(fact), converted)

        full_refreshes = {
            REGISTER_TABLE: accounts,
            GAPS_TABLE: conversion_gaps(closed_facts, rates),
        }
        writes = [
            *(partial(sync_fact, fact) for fact in closed_facts),
            *(partial(database.refresh, *args) for args in full_refreshes.items()),
        ]
        run_concurrently(database.spark, writes)


def history_totals(database: Database) -> DataFrame:
    """Return row counts and converted totals by dataset, company, code and month, using only database tables.

    `code` is the account code in the daily dataset, and the provider code in datasets that have one.
    """
    with ScratchDir(database.spark) as scratch:
        mappings = read_lookups(Mappings, database, scratch)
        accounts = scratch.save(database.read(REGISTER_TABLE))
        views = union_by_name(
            build_fact_view(
                fact,
                database.read(history_table_name(fact), split_by="period"),
                accounts,
                mappings,
            ).withColumns(
                {"dataset": lit(DATASETS[fact]), "amount_converted": col(fact.headline)}
            )
            for fact in FACTS
        )
        code = coalesce("account_code", "provider_code").alias("code")
        aggregations = [
            count("*").alias("row_count"),
            total("amount_converted").alias("amount_converted"),
        ]
        return checkpoint(
            views.groupBy("dataset", "company", code, "period").agg(*aggregations)
        )


def history_table_name(fact: Fact) -> str:
    """Return the name of the reporting database table that stores a fact's closed months."""
    return f"{CLOSED}_{fact.name}"
