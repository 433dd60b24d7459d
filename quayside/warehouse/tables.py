"""The warehouse and its tables, resolved using only the table name and the warehouse root."""

import re
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import UTC, datetime
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.errors import DeclarationError, MissingTableError
from quayside.names import quoted
from quayside.plans.definition import TableDefinition
from quayside.plans.receipts import Receipt
from quayside.warehouse.catalog import NO_FILES, CatalogName, new_generation_suffix
from quayside.warehouse.editions import SNAPSHOTS_FOLDER, Snapshot, SnapshotLog
from quayside.warehouse.plain import PlainState
from quayside.warehouse.state import Segment, TableState, merge_receipts

# Above this limit Spark adds partitions in several batches, exposing partial loads to readers.
_ADD_PARTITION_BATCH_SIZE = 100
_TABLE_NAME_PATTERN = re.compile(r"([a-z0-9_]+)\.([a-z0-9_]+)")


class Warehouse:
    """A collection of tables stored under ``root``.

    ``namespace_prefix`` is prepended to every catalog namespace, so that several warehouses, such
    as one for production and one per experiment, can use the same table names. ``clock`` returns
    the timezone-aware timestamp recorded when a load is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace_prefix: str = "",
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.namespace_prefix = namespace_prefix.lower()
        self.clock = clock
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> "Table":
        """Return the table ``namespace.name``, which need not exist yet. Names are lowercased."""
        match = _TABLE_NAME_PATTERN.fullmatch(name.lower())
        if not match:
            raise DeclarationError(
                f"a table is named namespace.name in a-z, 0-9 and _: {name!r}"
            )
        return self._tables.setdefault(match[0], Table(self, match[1], match[2]))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def open_all(self) -> dict["Table", TableState]:
        """Return every stored table and its state, making each queryable by name in a new session."""
        tables = (
            self.table(f"{namespace}.{name}")
            for namespace in storage.list_subfolders(self.spark, self.root)
            for name in storage.list_subfolders(self.spark, f"{self.root}/{namespace}")
            if _TABLE_NAME_PATTERN.fullmatch(f"{namespace}.{name}")
        )
        return {table: state for table in tables if (state := table.state())}

    def unused_folders(self) -> list[str]:
        """List the folders no table references: superseded data, and running or killed loads.

        A folder is safe to delete once it has been listed for longer than any query or load takes.
        The folders of tables created by other applications are excluded.
        """
        states = {
            table: state for table, state in self.open_all().items() if state.edition
        }
        used_paths = {
            segment.path for state in states.values() for segment in state.segments
        }
        ancestor_paths = {
            ancestor
            for path in used_paths
            for ancestor in (dirname(path), dirname(dirname(path)))
        }

        def find_unused(folder: str) -> Iterator[str]:
            for name in storage.list_subfolders(self.spark, folder):
                if (path := f"{folder}/{name}") in ancestor_paths:
                    yield from find_unused(path)
                elif path not in used_paths and name not in (
                    SNAPSHOTS_FOLDER,
                    NO_FILES,
                ):
                    yield path

        return [path for table in states for path in find_unused(table.folder)]


class Table:
    """A handle to a table's folder and catalog name. Modified via ``quayside.warehouse.writes``.

    ``own_folders`` holds the folders published by this instance, keyed by name. ``reclaim`` may
    delete only these, and has already processed the snapshots up to ``reclaimed_edition``.
    """

    def __init__(self, warehouse: Warehouse, namespace: str, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = f"{namespace}.{name}"
        self.folder = f"{warehouse.root}/{namespace}/{name}"
        self.editions = SnapshotLog(self.spark, self.folder)
        database = warehouse.namespace_prefix + namespace
        self.catalog = CatalogName(self.spark, database, name, self.folder)
        self.turn = threading.RLock()
        self.own_folders: dict[str, storage.OwnFolder] = {}
        self.reclaimed_edition = 0
        self._looking = threading.RLock()
        self._edition = 0
        self._state: TableState | None = None

    def sql_name(self, suffix: str = "") -> str:
        """Return the SQL identifier of this table, or of the helper table with ``suffix``."""
        return self.catalog.sql(suffix)

    def companion(self, purpose: str) -> "Table":
        """Return a companion table, such as this table's ``rejects``."""
        return self.warehouse.table(f"{self.name}_{purpose}")

    def exists(self) -> bool:
        return self.state() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. It remains readable after later loads, until reclaimed."""
        state = self.require_state()
        return state.stored_rows().selectExpr(*map(quoted, state.schema.names))

    def require_state(self) -> TableState:
        return self.existing(self.state())

    def existing(self, state: TableState | None) -> TableState:
        """Return ``state``, or raise ``MissingTableError`` if it is ``None``."""
        if state is None:
            raise MissingTableError(f"there is no table {self.name}")
        return state

    def state(self) -> TableState | None:
        """Sync the catalog and return the latest state, or ``None`` if the table does not exist."""
        with self._looking:
            catalog_entry = None if self._edition else self.catalog.entry()
            while (latest := self.editions.latest(self._edition)) > self._edition:
                self._take_up(self.editions.read(latest))
            if catalog_entry is not None and not self._edition:
                return PlainState.of(self.catalog, catalog_entry)
            return self._state

    def publish(
        self,
        base: TableState | None,
        definition: TableDefinition,
        segments: Collection[Segment],
        receipts: Sequence[Receipt] = (),
    ) -> TableState | None:
        """Publish ``segments`` as the table's contents, provided its state still equals ``base``.

        Returns the new state, or ``None`` with no changes made if another writer committed first.
        """
        segments = frozenset(segments)
        with self._looking:
            if self.state() != base:
                return None
            if isinstance(base, PlainState):
                base.switch_to(definition, segments, f"{self.folder}/{NO_FILES}")
                return self.state()
            is_append_only = (
                base and definition == base.definition and segments >= base.segments
            )
            reuse_generation = (
                is_append_only
                and len(segments - base.segments) <= _ADD_PARTITION_BATCH_SIZE
            )
            snapshot = Snapshot(
                self._edition + 1,
                self.warehouse.clock(),
                (
                    self.catalog.generation
                    if reuse_generation
                    else new_generation_suffix()
                ),
                definition,
                segments,
                merge_receipts(base.receipts if base else {}, receipts),
            )
            if not self.editions.add(snapshot):
                return None
            published_state = self._take_up(snapshot)
            # A newer snapshot may have been applied to a shared catalog before this one.
            self.state()
            return published_state

    def drop(self) -> None:
        """Drop a table created by the loader, without deleting its files."""
        with self._looking:
            while (state := self.state()) and state.edition:
                now = self.warehouse.clock()
                self.editions.add(
                    Snapshot(state.edition + 1, now, "", None, frozenset(), {})
                )

    def _take_up(self, snapshot: Snapshot) -> TableState | None:
        self.catalog.show(snapshot)
        self._edition = snapshot.number
        self._state = snapshot.definition and TableState(
            snapshot.number,
            self.sql_name(snapshot.generation),
            snapshot.segments,
            snapshot.definition,
            snapshot.receipts,
            self.spark,
        )
        return self._state
