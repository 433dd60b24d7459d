"""Persistent table metadata, stored as one small, self-contained JSON file per snapshot."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from quayside import storage
from quayside.plans.definition import ForeignKey, Layout, TableDefinition
from quayside.plans.schema import Schema
from quayside.warehouse.state import Segment

SNAPSHOTS_FOLDER = "_editions"
_METADATA_FILE = "table.json"


@dataclass(frozen=True)
class Snapshot:
    """A table's state as of ``published_at``. ``definition`` is ``None`` for a dropped table."""

    number: int
    published_at: datetime
    generation: str
    definition: TableDefinition | None
    segments: frozenset[Segment]
    receipts: Mapping[str, int]


@dataclass(frozen=True)
class SnapshotLog:
    """The log of snapshots in a table's ``folder``, with consecutive versions starting at 1."""

    spark: SparkSession
    folder: str

    def latest(self, known_version: int = 0) -> int:
        """Find the latest version by exponential search from ``known_version``, with no listing."""
        step = 1
        while step:
            if storage.exists(
                self.spark, f"{self._place(known_version + step)}/{_METADATA_FILE}"
            ):
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    def read(self, version: int) -> Snapshot:
        metadata = self._document(version)
        segments = (
            Segment(
                load_id,
                folder if ":/" in folder else f"{self.folder}/{folder}",
                partition,
            )
            for load_id, folder, partition in metadata["segments"]
        )
        return Snapshot(
            version,
            datetime.fromisoformat(metadata["published_at"]),
            metadata["generation"],
            metadata["definition"]
            and _deserialize_definition(**metadata["definition"]),
            frozenset(segments),
            metadata["receipts"],
        )

    def add(self, snapshot: Snapshot) -> bool:
        """Commit ``snapshot``. Return False if another writer already committed that version.

        Only one folder can be renamed to a given name, so no lock is needed and a stalled writer
        can never overwrite another writer's commit.
        """
        table_prefix = f"{self.folder}/"
        with storage.OwnFolder(
            self.spark, f"{self.folder}/{SNAPSHOTS_FOLDER}"
        ) as staging:
            metadata = {
                "writer": staging.name,
                "published_at": snapshot.published_at.isoformat(),
                "generation": snapshot.generation,
                "definition": snapshot.definition
                and _serialize_definition(snapshot.definition),
                "segments": sorted(
                    (s.load, s.folder.removeprefix(table_prefix), s.slice)
                    for s in snapshot.segments
                ),
                "receipts": snapshot.receipts,
            }
            metadata_path = f"{staging.path}/{staging.name}/{_METADATA_FILE}"
            storage.write_text(self.spark, metadata_path, json.dumps(metadata))
            staging.hand_over(staging.name, self._place(snapshot.number))
        return self._document(snapshot.number)["writer"] == staging.name

    def _place(self, version: int) -> str:
        return f"{self.folder}/{SNAPSHOTS_FOLDER}/{version:09}"

    def _document(self, version: int) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self._place(version)}/{_METADATA_FILE}")
        )


def _serialize_definition(definition: TableDefinition) -> dict:
    return {
        "columns": [
            {"name": column.name, "type": column.declared}
            for column in definition.schema
        ],
        "primary_key": definition.primary_key,
        "foreign_keys": [asdict(key) for key in definition.foreign_keys],
        "layout": asdict(definition.layout),
    }


def _deserialize_definition(
    columns: list, primary_key: str | None, foreign_keys: list, layout: dict
) -> TableDefinition:
    keys = [ForeignKey(**key) for key in foreign_keys]
    return TableDefinition(
        Schema.from_entries(columns), primary_key, keys, Layout(**layout)
    )
