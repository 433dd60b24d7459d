"""Holding table for orphan rows: valid rows whose parent record has not arrived yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.keys import orphan_flag
from quayside.warehouse.tables import Table


def get_holding_table(table: Table) -> Table:
    return table.companion("held")


def read_held(table: Table) -> DataFrame:
    """Read the orphan rows held for ``table``, with a violation flag for each foreign key."""
    holding_table = get_holding_table(table)
    if holding_table.exists():
        return holding_table.read()
    flag_columns = map(orphan_flag, table.require_state().definition.foreign_keys)
    return table.read().limit(0).withColumns(dict.fromkeys(flag_columns, F.lit(False)))
