"""Reclaim the storage of superseded data once readers can no longer need it."""

import logging
from datetime import datetime, timedelta
from itertools import pairwise, takewhile
from typing import NamedTuple

from quayside import storage
from quayside.warehouse.tables import Table

log = logging.getLogger(__name__)


class ReclaimResult(NamedTuple):
    """Expired folders: deleted (``freed``), or skipped as another run created them (``left``)."""

    freed: list[str]
    left: list[str]


def reclaim(
    table: Table, retention: timedelta, now: datetime | None = None
) -> ReclaimResult:
    """Delete the folders that were superseded more than ``retention`` before ``now``.

    A folder is retained while this table, another table or any snapshot within the retention period
    references it, so in-flight reads of those snapshots can finish. The folders of a running load
    are not in any snapshot yet and are never considered.

    The library only deletes folders it created in the same run. Expired folders from earlier runs
    are reported for an external retention job. Adopted folders are neither deleted nor reported.
    """
    cutoff = (now or table.warehouse.clock()) - retention
    with table.turn:
        snapshot_numbers = range(
            table.reclaimed_edition + 1, table.require_state().edition + 1
        )
        snapshot_pairs = pairwise(map(table.editions.read, snapshot_numbers))
        expired_pairs = list(
            takewhile(lambda pair: pair[1].published_at < cutoff, snapshot_pairs)
        )
        result = ReclaimResult([], [])
        if not expired_pairs:
            return result

        # Removed segments are never re-added, so checking the oldest retained snapshot is enough.
        expired, (_, oldest_retained) = [
            snapshot for snapshot, _ in expired_pairs
        ], expired_pairs[-1]
        live_states = [oldest_retained, *table.warehouse.open_all().values()]
        live_segments = {segment for state in live_states for segment in state.segments}
        live_loads = {segment.name for segment in live_segments}
        for generation in {snapshot.generation for snapshot in expired} - {
            "",
            oldest_retained.generation,
        }:
            table.catalog.retire(generation)
        for segment in {
            segment for snapshot in expired for segment in snapshot.segments
        } - live_segments:
            if folder := table.own_folders.get(segment.name):
                folder.remove(
                    segment.path.removeprefix(folder.path)
                    if folder.name in live_loads
                    else ""
                )
                result.freed.append(segment.path)
            elif _exists_in_table_folder(table, segment.path):
                result.left.append(segment.path)
        table.reclaimed_edition += len(expired)
    log.info("%s: freed %d folders and left %d", table.name, *map(len, result))
    return result


def _exists_in_table_folder(table: Table, path: str) -> bool:
    return path.startswith(f"{table.folder}/") and storage.exists(table.spark, path)
