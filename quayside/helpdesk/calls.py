"""Load the phone system's fixed-width files, which have mixed encodings and line endings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside import Schema, TableDefinition, object_key
from quayside.helpdesk.declarations import CALL_FORMAT, CALL_RECORD
from quayside.helpdesk.workspace import Workspace, lenient_task
from quayside.loading.quarantine import get_repairs_table
from quayside.warehouse.alter import create_table

REPAIR_LOG = Schema.of(
    object_key="text",
    line_no="int8",
    column_name="text",
    call_id="int8",
    loaded_value="text",
    replaced_bytes="int4",
    original_hex="text",
)


def load_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fixed-width call records with their source object keys, and return the table.

    Widths are in bytes. Records with the wrong length or an undecodable field are quarantined
    with their raw bytes.
    """
    workspace = Workspace(spark, data_dir)
    files = workspace.land_objects("call_lines")
    audit_columns = {"object_key": object_key()}
    return workspace.load(
        lenient_task("desk.calls", files, CALL_RECORD, stamps=audit_columns)
    ).read()


def repair_invalid_bytes(
    spark: SparkSession, data_dir: str, replacement: str = "?"
) -> DataFrame:
    """Load call records, replacing each invalid UTF-8 byte in agent names and remarks.

    Return the repair log, which lists each modified value with its original bytes.
    """
    workspace = Workspace(spark, data_dir)
    repair_format = replace(CALL_FORMAT, replace_invalid=replacement)
    files = replace(workspace.land_objects("call_lines"), format=repair_format)
    repair_log = get_repairs_table(
        workspace.load(lenient_task("desk.calls", files, CALL_RECORD, key="call_id"))
    )
    create_table(repair_log, TableDefinition(REPAIR_LOG))
    return repair_log.read().select(REPAIR_LOG.names)
