"""Helpers for building small test tables from dicts. Omitted columns default to null."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import schemas
from tallyhouse.operators.conversion import Rates

INPUT_TABLES = {
    "workbook_files": schemas.WORKBOOK_FILES,
    "sheet_rows": schemas.SHEET_ROWS,
    **{fact.source: fact.source_schema for fact in schemas.FACTS},
    "account_register": schemas.ACCOUNT_REGISTER,
    "entity_map": schemas.ENTITY_MAP,
    "provider_map": schemas.PROVIDER_MAP,
    "subject_map": schemas.SUBJECT_MAP,
    "entity_currency": schemas.ENTITY_CURRENCY,
    "fx_rates": schemas.FX_RATES,
    "close_log": schemas.CLOSE_LOG,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    schemas.SHEET_ROWS["cells"]: pa.list_(
        pa.struct(dict.fromkeys(("header", "kind", "text"), pa.string()))
    ),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(schema, rows):
    """Build an Arrow table from the rows. Dates and decimals may be given as strings."""
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(schema)
    return pa.table(
        {
            name: _make_arrow_array(dtype, [row.get(name) for row in rows])
            for name, dtype in schema.items()
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from the rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def fact_rows(spark, fact, rows):
    """Build a DataFrame with the fact's source schema, defaulting to entity ``a``, March 2022 and the open tier."""
    defaults = {"entity": "a", "period": "2022-03-01", "tier": "open"}
    return make_df(spark, fact.source_schema, ({**defaults, **row} for row in rows))


def make_myr_rates(spark, *monthly_rates):
    """Build MYR exchange rates for the entity ``abroad`` from (rate month, rate) pairs."""
    return Rates(
        make_df(
            spark, schemas.ENTITY_CURRENCY, [{"entity": "Abroad", "currency": "MYR"}]
        ),
        make_df(
            spark,
            schemas.FX_RATES,
            ({"currency": "MYR", "rate_month": m, "rate": r} for m, r in monthly_rates),
        ),
    )


def write_input_tables(data_dir, **tables):
    """Write all input tables as Parquet, empty unless rows are given, and return the directory path."""
    assert set(tables) <= set(INPUT_TABLES)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _make_arrow_array(dtype, values):
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
        )
    if dtype in _TEXT_PARSERS:
        values = [
            _TEXT_PARSERS[dtype](value) if isinstance(value, str) else value
            for value in values
        ]
    return pa.array(values, _ARROW_TYPES[dtype])
