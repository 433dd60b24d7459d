"""Test that cleanup deletes a load's files if and only if its retention period has expired."""

from quayside.helpdesk import upkeep, upkeep_sql
from tests.support import to_multiset


def test_replaced_files_are_deleted_after_retention_period(spark, data_dir, database):
    report_df = upkeep.reclaim_replaced_files(spark, data_dir)
    expected = database.sql(upkeep_sql.LOADS_AFTER_CLEANUPS).fetchall()
    assert to_multiset(report_df.drop("stored_bytes")) == to_multiset(expected)
    is_empty_by_state = set(
        to_multiset(report_df.selectExpr("state", "stored_bytes = 0"))
    )
    assert is_empty_by_state == {
        ("current", False),
        ("retained", False),
        ("freed", True),
    }
