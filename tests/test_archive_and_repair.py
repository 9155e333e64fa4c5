"""Tests for archiving workbook versions and repairing duplicate loads. All file contents are synthetic."""

import os
from datetime import date, datetime

from pyspark.sql.functions import udf

from tallyhouse.catalog import load_query_sql
from tallyhouse.plans.archiving import WorkbookArchive
from tallyhouse.plans.queries import repair_double_loads
from tallyhouse.plans.repairing import LoadRepair
from tallyhouse.schemas import LEDGER
from tallyhouse.sources.folders import list_files, with_content
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.storage import Location, claim_output_dir
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    collect_values,
)
from tests.support.tables import fact_rows, write_input_tables


def save(share, name, content, day):
    file = share / "2022-5" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (86_400 * (day - 1),) * 2)


def test_each_version_is_archived_once_and_retained_after_source_deletion(
    spark, tmp_path
):
    share = tmp_path / "share"
    archive = WorkbookArchive(claim_output_dir(spark, str(tmp_path / "archive")))
    files = {
        "甲 a.xlsx": b"one",
        "甲 A.copy.xlsx": b"one",
        ".b.xlsx": b"",
        "~$c.xlsx": b"lock",
        "notes.txt": b"x",
    }
    for name, content in files.items():
        save(share, name, content, day=1)
    archive.add_new_saves(Location(spark, str(share)))

    save(share, "甲 a.xlsx", b"two", day=2)
    (share / "2022-5" / ".b.xlsx").unlink()
    for _ in range(2):
        archive.add_new_saves(Location(spark, str(share)))

    first_mtime = datetime(1970, 1, 1)
    second_mtime = datetime(1970, 1, 2)
    assert collect_rows(
        archive.saves(), "path", "modified_at", "run_no", "size_bytes", "copies"
    ) == [
        ("share/2022-5/.b.xlsx", first_mtime, 1, 0, 1),
        ("share/2022-5/甲 A.copy.xlsx", first_mtime, 1, 3, 2),
        ("share/2022-5/甲 a.xlsx", first_mtime, 1, 3, 2),
        ("share/2022-5/甲 a.xlsx", second_mtime, 2, 3, 1),
    ]
    assert collect_values(archive.table.read(), "content") == [
        b"",
        b"one",
        b"one",
        b"two",
    ]


def test_content_is_null_when_file_is_modified_after_listing(spark, tmp_path):
    save(tmp_path, "a.xlsx", b"listed", day=1)
    share = Location(spark, str(tmp_path))
    files_df = list_files(share, ["2022-5"])
    save(tmp_path, "a.xlsx", b"saved again", day=2)
    assert collect_values(
        with_content(files_df, share, unchanged_only=True), "content"
    ) == [None]


def test_repair_deduplicates_only_batches_whose_copy_counts_have_a_common_divisor(
    spark, tmp_path
):
    copy_counts = {
        "twice": (2, 2, 4),
        "genuine": (1, 2, 2),
        "lone": (3,),
        "thrice": (6, 9, 30_000),
        "coprime": (6, 10, 15),
    }
    entries = [
        {
            "entity": entity.upper() if copy_no % 2 else entity,
            "period": "2022-03-01",
            "tier": "open",
            "amount": amount,
        }
        for entity, counts in copy_counts.items()
        for amount, count in enumerate(counts)
        for copy_no in range(count)
    ]
    data_dir = write_input_tables(tmp_path, ledger_entries=entries)
    repaired_dir = str(tmp_path / "repaired")
    for _ in range(2):
        result = repair_double_loads(spark, data_dir, output_dir=repaired_dir)
        assert_matches_sql(
            result, connect_duckdb(data_dir), load_query_sql()["repair_double_loads"]
        )
    assert dict(collect_rows(result, "entity", "loads")) == {
        "TWICE": 2,
        "GENUINE": 1,
        "LONE": 1,
        "THRICE": 3,
        "COPRIME": 1,
    }
    assert (
        collect_values(repair_double_loads(spark, repaired_dir), "removed_rows")
        == [0] * 5
    )


def test_repair_scans_staged_unique_rows_at_most_twice(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_save = ScratchDir.save

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        ScratchDir,
        "save",
        lambda *args: original_save(*args).filter(count_row.asNondeterministic()()),
    )
    entries = [{"amount": amount} for amount in [*range(1000), 1, 2]]
    repair = LoadRepair(Location(spark, str(tmp_path)))
    repair.repair({LEDGER: fact_rows(spark, LEDGER, entries)})

    assert repair.repaired[LEDGER].read().count() == len(entries)
    assert len(entries) < rows_read.value < 2.1 * len(entries)


def test_repair_is_null_safe_ignores_entity_case_and_excludes_null_batch_keys(
    spark, tmp_path, as_if_large
):
    loaded_twice = [
        {"entity": "twice"},
        {"entity": "Twice"},
        *[{"entity": "twice", "memo": ""}] * 4,
    ]
    loaded_once = [
        {"entity": "once"},
        {"entity": "ONCE", "memo": "x"},
        *[{"entity": "once", "memo": "y"}] * 2,
    ]
    null_duplicates = [
        {"entity": "blank"},
        {"entity": "blank"},
        {"entity": "blank", "memo": "x"},
    ]
    null_key_rows = [
        {"entity": None},
        {"tier": None},
        {"period": None},
        {"period": None},
    ]
    repair = LoadRepair(Location(spark, str(tmp_path)))
    repair.repair(
        {
            LEDGER: fact_rows(
                spark,
                LEDGER,
                loaded_twice + loaded_once + null_duplicates + null_key_rows,
            )
        }
    )

    assert collect_rows(repair.repaired[LEDGER].read(), "entity", "memo") == [
        *[
            ("ONCE", "x"),
            ("Twice", None),
            ("blank", None),
            ("blank", None),
            ("blank", "x"),
        ],
        *[("once", None), ("once", "y"), ("once", "y"), ("twice", ""), ("twice", "")],
    ]
    assert collect_rows(repair.quarantined[LEDGER].read(), "entity", "memo") == [
        ("Twice", None),
        *[("twice", "")] * 2,
    ]
    march = date(2022, 3, 1)
    assert collect_rows(
        repair.summary().filter("kept_rows = 0"), "tier", "entity", "period", "loads"
    ) == [
        (None, "A", march, 1),
        ("open", None, march, 1),
        ("open", "A", None, 1),
    ]
