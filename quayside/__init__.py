"""Quayside loads landed files into analytics tables on Spark, and keeps those tables current."""

from quayside.errors import (
    BatchError,
    ConflictError,
    DeclarationError,
    MissingTableError,
    QuaysideError,
)
from quayside.loading.holding import read_held
from quayside.loading.loader import LoadResult, check, load
from quayside.loading.quarantine import read_rejects
from quayside.loading.retry import release_held, retry_rejects
from quayside.loading.schedule import backfill, run_in_order
from quayside.plans.definition import ForeignKey, Layout, TableDefinition
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema
from quayside.plans.task import LoadTask, ValueRules
from quayside.plans.templates import daily, every
from quayside.session import session_builder
from quayside.sources.columnar import Columnar
from quayside.sources.dated import DatedFolders
from quayside.sources.delimited import Delimited
from quayside.sources.files import Files, Frame
from quayside.sources.fixed_width import FixedWidth
from quayside.sources.json_lines import JsonLines
from quayside.sources.manifest import Manifest
from quayside.sources.multiline_csv import MultilineCsv
from quayside.sources.records import object_key, place, run_date
from quayside.streaming.loads import load_new_files, start_loading
from quayside.streaming.runner import StreamSettings
from quayside.warehouse.retention import reclaim
from quayside.warehouse.tables import Table, Warehouse

__all__ = [
    "BatchError",
    "Columnar",
    "ConflictError",
    "DatedFolders",
    "DeclarationError",
    "Delimited",
    "Files",
    "FixedWidth",
    "ForeignKey",
    "Frame",
    "JsonLines",
    "Layout",
    "LoadResult",
    "LoadTask",
    "Manifest",
    "MissingTableError",
    "MultilineCsv",
    "QuaysideError",
    "Receipt",
    "Schema",
    "StreamSettings",
    "Table",
    "TableDefinition",
    "ValueRules",
    "Warehouse",
    "backfill",
    "check",
    "daily",
    "every",
    "load",
    "load_new_files",
    "object_key",
    "place",
    "read_held",
    "read_rejects",
    "reclaim",
    "release_held",
    "retry_rejects",
    "run_date",
    "run_in_order",
    "session_builder",
    "start_loading",
]
