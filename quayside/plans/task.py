"""Configuration for a single load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame

from quayside.errors import DeclarationError
from quayside.plans.definition import (
    ForeignKey,
    Layout,
    choice,
    coerce_to_tuple,
    validate_integer,
)
from quayside.plans.receipts import Receipt
from quayside.plans.schema import SchemaLike
from quayside.sources.records import Source

MODES = ("append", "truncate", "rebuild", "upsert", "replace_slices")
STATISTICS = ("off", "estimated", "exact")


@dataclass(frozen=True)
class ValueRules:
    """Options for coercing source values to their column types.

    truncate_strings: truncate a string to its column's width instead of rejecting the record.
    declared_limits:  enforce the widths and ``NOT NULL`` constraints declared by the load, even
                      where the existing table is more permissive.
    trim_blanks:      remove trailing spaces from strings.
    blank_is_null:    read a string that is empty or all spaces as null.
    time_formats:     Spark datetime patterns, ``epoch_seconds``, ``epoch_millis`` or
                      ``epoch_micros``, tried before the built-in timestamp formats.
    date_formats:     like ``time_formats``, but for dates.
    """

    truncate_strings: bool = False
    declared_limits: bool = False
    trim_blanks: bool = False
    blank_is_null: bool = False
    time_formats: str | Sequence[str] = ()
    date_formats: str | Sequence[str] = ()

    def __post_init__(self):
        for setting in ("time_formats", "date_formats"):
            object.__setattr__(
                self, setting, coerce_to_tuple(getattr(self, setting), str, setting)
            )


@dataclass(frozen=True, eq=False)
class LoadTask:
    """Load ``source`` into ``table`` (``namespace.name``), creating the table if needed.

    schema: a ``Schema``, a list of names and types, a ``StructType`` or a schema file path.
        Defaults to the existing table's schema. Declared columns missing from the table are
        added. Existing columns keep the table's type, except in a rebuild.
    allowed_types: an allowlist of types the schema may declare, such as ``int8`` or ``varchar(n)``.
    mode: ``append`` adds the rows. ``truncate`` replaces all rows. ``rebuild`` also replaces the
        schema, keys and layout. ``upsert`` merges by ``key`` and ``version``.
        ``replace_slices`` overwrites only the partitions present in the batch.
    key, foreign_keys, layout: recorded when the table is created or rebuilt, otherwise only
        validated against the schema.
    max_rejects: how many records may be quarantined before the load fails; ``None`` for no limit.
    allow_empty: whether to load an empty batch. This is an error by default, so that a missing
        extract cannot empty a table.
    newest_only: deduplicate the batch to the latest row per key before an upsert.
    tie_breakers: columns that break ties between equal versions, in the batch and against the table.
    reject_unmatchable: quarantine upsert records with a null key or version.
    hold_orphans: route rows that violate a foreign key to the target's holding table.
    stamps: derived columns, as expressions over the typed values, ``object_key()``, ``place()``
        and ``run_date()``.
    runs: the dates or times substituted into the source and schema templates. An upsert applies
        multiple runs as if they were loaded sequentially, in the given order.
    receipts: idempotency markers that make the load apply at most once across reruns.
    statistics: ``estimated`` refreshes Spark's optimizer statistics; ``exact`` stores a profile
        of every column in the target's statistics table.
    """

    table: str
    source: Source | DataFrame
    schema: SchemaLike | None = None
    mode: str = "append"
    key: str | None = None
    version: str | None = None
    foreign_keys: ForeignKey | Sequence[ForeignKey] = ()
    layout: Layout = Layout()
    rules: ValueRules = ValueRules()
    max_rejects: int | None = 0
    allow_empty: bool = False
    newest_only: bool = False
    tie_breakers: str | Sequence[str] = ()
    reject_unmatchable: bool = False
    hold_orphans: bool = False
    stamps: Mapping[str, Column] = field(default_factory=dict)
    runs: date | Sequence[date] = ()
    receipts: Receipt | Sequence[Receipt] = ()
    statistics: str = "off"
    allowed_types: Sequence[str] | None = None

    def __post_init__(self):
        object.__setattr__(self, "mode", choice(self.mode, MODES, "mode"))
        object.__setattr__(
            self, "statistics", choice(self.statistics, STATISTICS, "statistics")
        )
        item_types = dict(
            foreign_keys=ForeignKey, tie_breakers=str, runs=date, receipts=Receipt
        )
        for setting, item_type in item_types.items():
            object.__setattr__(
                self,
                setting,
                coerce_to_tuple(getattr(self, setting), item_type, setting),
            )
        if self.mode == "upsert" and not (self.key and self.version):
            raise DeclarationError("an upsert needs both a key and a version column")
        if self.mode != "upsert" and (self.newest_only or self.reject_unmatchable):
            raise DeclarationError(
                "newest_only and reject_unmatchable apply to upserts only"
            )
        if self.max_rejects is not None:
            validate_integer(self.max_rejects, 0, "max_rejects")

    def but(self, **overrides) -> "LoadTask":
        """Return a copy of this task with the given settings overridden."""
        return replace(self, **overrides)
