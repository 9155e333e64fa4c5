"""Expressions over a sheet row's `cells`, an array of (header, kind, text) in column order.

Columns vary between sheets, so they are selected with per-row array operations. This avoids a
shuffle and lets one query plan handle every workbook. Header lookups require a `headers` column,
which the caller derives once from `cells`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, when

from tallyhouse.layout import SCRATCH_HEADER_PREFIX


def is_named_header(header: Column) -> Column:
    """Check whether a header identifies a data column rather than a scratch column."""
    return header.isNotNull() & ~header.startswith(SCRATCH_HEADER_PREFIX)


def get_named_cells() -> Column:
    """Return the row's cells, excluding scratch columns."""
    return F.filter("cells", lambda cell: is_named_header(cell["header"]))


def get_cells_through_header(header: str) -> Column:
    """Return the cells up to and including the given header, or an empty array if it is missing."""
    return F.slice("cells", 1, array_position("cells.header", header).cast("int"))


def has_headers(headers: Iterable[str]) -> Column:
    """Check whether the sheet has all the given headers."""
    return reduce(and_, (array_position("headers", header) > 0 for header in headers))


def get_cell_by_header(header: str) -> Column:
    """Return the cell for the given header, or null if the header is missing."""
    return get("cells", array_position("headers", header) - 1)


def get_numeric_cell_text(cell: Column) -> Column:
    """Return the text of a numeric cell, or null for other cell types, even a text cell containing ``12.5``."""
    return when(cell["kind"] == "number", cell["text"])
