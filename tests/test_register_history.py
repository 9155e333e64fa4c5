"""Tests for upserting monthly snapshots into the account history."""

from datetime import date

from pyspark.sql import functions as F

from tallyhouse.intake.register_history import (
    HISTORY_SCHEMA,
    get_history_table,
    upsert_month,
)
from tallyhouse.sources.storage import claim_output_dir
from tests.support.compare import collect_rows
from tests.support.tables import make_df


def test_out_of_order_upserts_extend_split_and_merge_validity_intervals(
    spark, tmp_path
):
    history_table = get_history_table(claim_output_dir(spark, str(tmp_path)))

    def upsert_and_read(month, *statuses):
        period = date(2022, month, 1)
        base_row = {
            "entity": "E",
            "account_alias": "A",
            "valid_from": period,
            "valid_to": date(2022, month + 1, 1),
        }
        upsert_month(
            history_table,
            make_df(
                spark,
                HISTORY_SCHEMA,
                ({**base_row, "status": status} for status in statuses),
            ),
            period,
        )
        return collect_rows(
            history_table.read(), F.month("valid_from"), F.month("valid_to"), "status"
        )

    assert upsert_and_read(1, None) == [(1, 2, None)]
    assert upsert_and_read(3, None) == [(1, 2, None), (3, 4, None)]
    assert upsert_and_read(2, None) == upsert_and_read(2, None) == [(1, 4, None)]
    assert upsert_and_read(2, "frozen") == [
        (1, 2, None),
        (2, 3, "frozen"),
        (3, 4, None),
    ]
    assert upsert_and_read(3) == [(1, 2, None), (2, 3, "frozen")]
