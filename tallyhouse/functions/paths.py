"""Expressions for extracting file metadata from the `path` column: ``<root>/<month>/<entity>.xlsx``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

WORKBOOK_STATUS = "workbook"
WORKBOOK_EXTENSION = "xlsx"
MONTH_FOLDER_PATTERN = "[0-9]{4}-(?:[1-9]|1[0-2])"

_LOCK_FILE_MARKER = "~$"


def file_name() -> Column:
    """Return the last component of the path."""
    return substring_index("path", "/", -1)


def folder() -> Column:
    """Return the parent folder name, or an empty string for a bare file name."""
    return substring_index(substring_index(concat(lit("/"), "path"), "/", -2), "/", 1)


def classify_file() -> Column:
    """Return ``workbook`` or the reason for exclusion: ``other_folder``, ``not_xlsx`` or ``lock_file``."""
    name = file_name()
    return (
        when(~folder().rlike(rf"^{MONTH_FOLDER_PATTERN}\z"), "other_folder")
        .when(~name.endswith(WORKBOOK_EXTENSION), "not_xlsx")
        .when(name.contains(_LOCK_FILE_MARKER), "lock_file")
        .otherwise(WORKBOOK_STATUS)
    )


def entity() -> Column:
    """Extract the workbook's entity, which is its file name up to the first dot."""
    return substring_index(file_name(), ".", 1).alias("entity")


def period() -> Column:
    """Derive the workbook's period from its folder name, regardless of the dates it contains."""
    return folder().try_cast("date").alias("period")
