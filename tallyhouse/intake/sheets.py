"""Schemas that map the cells of each tabular sheet to typed columns.

Cleaning and error reporting share these schemas, so both interpret cells
the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, size

from tallyhouse import layout, schemas
from tallyhouse.functions import paths
from tallyhouse.functions.cells import (
    get_cell_by_header,
    get_cells_through_header,
    has_headers,
    get_named_cells,
    get_numeric_cell_text,
)
from tallyhouse.functions.dates import parse_date, parse_loose_date, parse_timestamp
from tallyhouse.functions.numbers import (
    extract_decimal,
    parse_number,
    parse_whole_number,
)
from tallyhouse.functions.text import null_tokens, strip_identifier
from tallyhouse.layout import HEADERS, Layout
from tallyhouse.operators.projection import evaluate_once

ROW_LOCATION_COLUMNS = ("path", "sheet", "row_no")

BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class CellParser:
    """Parser that converts a cell to a typed value.

    Attributes:
        parse: Converts the cell's text to a value, or null.
        failure: The error reason logged when a non-blank cell parses to null; None if that is not data loss.
        numbers_only: Whether to accept only numeric cells, so that numbers stored as text parse to null.
    """

    parse: Callable[[Column], Column]
    failure: str | None = None
    numbers_only: bool = False

    def __call__(self, cell: Column) -> Column:
        return self.parse(
            get_numeric_cell_text(cell) if self.numbers_only else cell["text"]
        )


TEXT = CellParser(lambda text: text)
LABEL = CellParser(null_tokens)
IDENTIFIER = CellParser(lambda text: null_tokens(strip_identifier(text)))
TIMESTAMP = CellParser(parse_timestamp, BAD_DATE)
DATE = CellParser(parse_date, BAD_DATE)
LOOSE_DATE = CellParser(parse_loose_date, BAD_DATE)
NUMBER = CellParser(parse_number, BAD_NUMBER)
COUNT = CellParser(parse_whole_number, BAD_NUMBER)
LOOSE_NUMBER = CellParser(extract_decimal, BAD_NUMBER)
STRICT_NUMBER = replace(NUMBER, numbers_only=True)
STRICT_COUNT = replace(COUNT, numbers_only=True)


@dataclass(frozen=True)
class SheetSchema:
    """Schema for sheets whose columns are resolved by header.

    Attributes:
        sheets: The names of the sheets that use this schema.
        readers: The cell parser for each output column, in column order.
        needed: Required columns. The sheet is rejected if any of their headers is missing.
        must_read: Columns that must parse to a non-null value for a row to be kept.
        must_fill: Columns whose cells must be non-blank for a row to be kept.
        last_header: If set, columns after this header are ignored.
    """

    sheets: tuple[str, ...]
    readers: Mapping[str, CellParser]
    needed: tuple[str, ...] = ()
    must_read: tuple[str, ...] = ()
    must_fill: tuple[str, ...] = ()
    last_header: str | None = None

    def applies(self) -> Column:
        """Check whether a row belongs to a sheet that uses this schema."""
        return col("sheet").isin(*self.sheets)

    def counted_cells(self) -> Column:
        """Return the subset of a row's `cells` that can map to columns. The methods below expect this subset."""
        return (
            get_cells_through_header(self.last_header)
            if self.last_header
            else col("cells")
        )

    def fits(self) -> Column:
        """Check whether the sheet has all required columns."""
        return has_headers(HEADERS[name] for name in self.needed)

    def cell(self, name: str) -> Column:
        """Return the cell that maps to the named column."""
        return get_cell_by_header(HEADERS[name])

    def binds(self, names: list[str], header: Column, offset: Column) -> Column:
        """Check whether the cell with this header and offset maps to one of the named columns."""
        return header.isin([HEADERS[name] for name in names])

    def is_record(self) -> Column:
        """Check whether a row is a data record rather than a blank line, a label or a total."""
        required_values = [
            self.readers[name](self.cell(name)) for name in self.must_read
        ]
        required_values += [self.cell(name)["text"] for name in self.must_fill]
        return reduce(and_, map(isnotnull, required_values))

    def records(self, sheet_rows: DataFrame) -> DataFrame:
        """Parse this schema's sheets into typed records with their source location, entity and period."""
        conforming = with_cells(
            sheet_rows.filter(self.applies()), self.counted_cells()
        ).filter(self.fits())
        mapped = evaluate_once(
            conforming, **{name: self.cell(name) for name in self.readers}
        )
        for name in self.must_fill:
            mapped = mapped.filter(isnotnull(f"{name}.text"))
        parsed = evaluate_once(
            mapped, **{name: parser(col(name)) for name, parser in self.readers.items()}
        )
        enriched = evaluate_once(
            parsed.dropna(subset=self.must_read),
            entity=paths.entity(),
            period=paths.period(),
        )
        return enriched.select(*ROW_LOCATION_COLUMNS, "entity", "period", *self.readers)


class PositionalSheetSchema(SheetSchema):
    """Schema for sheets whose named columns are resolved by position, regardless of header text."""

    def counted_cells(self) -> Column:
        return get_named_cells()

    def fits(self) -> Column:
        return size("cells") == len(self.readers)

    def cell(self, name: str) -> Column:
        return get("cells", list(self.readers).index(name))

    def binds(self, names: list[str], header: Column, offset: Column) -> Column:
        return offset.isin([list(self.readers).index(name) for name in names])


def with_cells(sheet_rows: DataFrame, cells: Column) -> DataFrame:
    """Replace the `cells` column with the given subset and set `headers` to match."""
    return evaluate_once(sheet_rows, cells=cells, headers=cells["header"])


PLAIN_LEDGER = SheetSchema(
    sheets=layout.PLAIN_LEDGER_SHEETS,
    readers={
        **dict.fromkeys(schemas.LEDGER_FIELDS, TEXT),
        **dict.fromkeys(("seq_no", "txn_count", "user_count"), COUNT),
        "entry_ts": TIMESTAMP,
        "amount": NUMBER,
    },
    needed=("amount",),
    must_read=("amount",),
)
HISTORY_LEDGER = replace(PLAIN_LEDGER, sheets=layout.LEDGER_SHEETS)
EXPENSES = replace(
    PLAIN_LEDGER,
    sheets=(layout.EXPENSE_SHEET,),
    needed=("amount", "entry_ts", "subject_l3", "memo"),
    must_read=("amount", "entry_ts"),
)
BALANCES = SheetSchema(
    sheets=layout.BALANCE_SHEETS,
    readers={
        **dict.fromkeys(schemas.BALANCE_FIELDS, TEXT),
        **dict.fromkeys(schemas.BALANCE_MONEY, STRICT_NUMBER),
        **dict.fromkeys(schemas.BALANCE_COUNTS, STRICT_COUNT),
        "biz_date": DATE,
    },
    needed=("biz_date",),
    must_fill=("biz_date",),
    last_header=layout.MEMO_HEADER,
)
OPERATIONS = SheetSchema(
    sheets=(layout.OPERATIONS_SHEET,),
    readers={
        "biz_date": LOOSE_DATE,
        "order_count": LOOSE_NUMBER,
        "stake": LOOSE_NUMBER,
        "amount": NUMBER,
    },
    needed=tuple(schemas.OPERATIONS_FIELDS),
    must_read=("amount",),
)
ACCOUNTS = PositionalSheetSchema(
    sheets=(layout.ACCOUNT_SHEET,),
    readers={
        **dict.fromkeys(schemas.ACCOUNT_FIELDS, LABEL),
        **dict.fromkeys(("account_no", "phone"), IDENTIFIER),
        "seq_no": STRICT_COUNT,
        "price": STRICT_NUMBER,
        "purchase_date": LOOSE_DATE,
    },
    must_fill=("account_alias",),
)


def get_sheet_schemas(sheet_layout: Layout) -> list[SheetSchema]:
    """Return the schemas of all sheets except the daily report, which is a pivoted grid."""
    ledger_schemas = (
        [HISTORY_LEDGER] if sheet_layout.history else [PLAIN_LEDGER, EXPENSES]
    )
    return [*ledger_schemas, BALANCES, OPERATIONS, ACCOUNTS]
