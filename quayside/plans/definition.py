"""Table definitions: schema, declared keys and physical layout."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql.types import BooleanType, DateType, IntegralType

from quayside.errors import DeclarationError
from quayside.functions.ordinals import has_ordinal
from quayside.plans.schema import Schema

SORT_STYLES = ("compound", "interleaved")
BINNINGS = ("quantile", "range")
Z_VALUE_BITS = 63


def choice(value: str, choices: Sequence[str], setting: str) -> str:
    """Validate that ``value`` is one of ``choices``, ignoring case, and return it in lowercase."""
    if not isinstance(value, str) or value.lower() not in choices:
        raise DeclarationError(
            f"{setting} must be one of {', '.join(choices)}; got {value!r}"
        )
    return value.lower()


def validate_integer(value: int, minimum: int, setting: str) -> None:
    if not isinstance(value, int) or value < minimum:
        raise DeclarationError(
            f"{setting} must be a whole number from {minimum}; got {value!r}"
        )


def coerce_to_tuple(value, item_type: type, setting: str) -> tuple:
    """Convert a single ``item_type`` value, or a list of them, to a tuple."""
    values = (value,) if isinstance(value, item_type) else value
    if not (
        isinstance(values, list | tuple)
        and all(isinstance(v, item_type) for v in values)
    ):
        raise DeclarationError(
            f"{setting} must be a {item_type.__name__} or a list; got {value!r}"
        )
    return tuple(values)


@dataclass(frozen=True)
class ForeignKey:
    """Declares that ``column`` references ``parent_column`` in the table ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, bucketing and sort order.

    bucket_by:    the distribution key. Equal values go to the same one of ``buckets`` buckets, so
                  identically bucketed tables join without a shuffle.
    sort_by:      one or more sort keys, which let filters skip files and row groups.
    sort_style:   ``compound`` sorts by each key in turn. ``interleaved`` (Z-order) weights all
                  keys equally by interleaving the bits of each key's bin number.
    binning:      ``quantile`` bins have equal row counts, which keeps the weights equal on skewed
                  keys. ``range`` bins have equal width. Each key has ``2 ** bin_bits`` bins.
    partition_by: a low-cardinality column, such as a run date, with one directory per value.
    min_files:    the minimum file count for a sorted load; more are written as data grows.
    bins:         the bin boundaries of each interleaved key. They are computed from the first rows
                  loaded, and recomputed only on compaction or a full overwrite.
    """

    bucket_by: str | None = None
    buckets: int = 32
    sort_by: str | Sequence[str] = ()
    sort_style: str = "compound"
    binning: str = "quantile"
    bin_bits: int = 7
    partition_by: str | None = None
    min_files: int = 1
    bins: Sequence[Sequence] = field(default=(), repr=False)

    def __post_init__(self):
        object.__setattr__(
            self, "sort_by", coerce_to_tuple(self.sort_by, str, "sort_by")
        )
        object.__setattr__(
            self, "sort_style", choice(self.sort_style, SORT_STYLES, "sort_style")
        )
        object.__setattr__(self, "binning", choice(self.binning, BINNINGS, "binning"))
        object.__setattr__(self, "bins", tuple(map(tuple, self.bins)))
        if not isinstance(self.bucket_by, str | None):
            raise DeclarationError(
                f"a table has one distribution key, got {self.bucket_by!r}"
            )
        for setting in ("buckets", "bin_bits", "min_files"):
            validate_integer(getattr(self, setting), 1, setting)
        if self.interleaved and self.bin_bits * len(self.sort_by) > Z_VALUE_BITS:
            raise DeclarationError(
                f"interleaved keys share {Z_VALUE_BITS} bits; lower bin_bits"
            )

    @property
    def interleaved(self) -> bool:
        """Whether interleaved sorting applies, which requires at least two sort keys."""
        return self.sort_style == "interleaved" and len(self.sort_by) > 1

    @property
    def keys(self) -> list[str]:
        """The partition, distribution and sort columns."""
        return [
            key for key in (self.partition_by, self.bucket_by, *self.sort_by) if key
        ]

    def bound_to(self, schema: Schema) -> "Layout":
        """Validate the keys against ``schema`` and return a copy that uses the schema's casing."""
        sort_keys = list(
            dict.fromkeys(schema.require(key, "sort key") for key in self.sort_by)
        )
        for key in sort_keys:
            if self.interleaved and not has_ordinal(key.data_type):
                raise DeclarationError(
                    f"{key.name!r} of type {key.declared} cannot be interleaved"
                )
        resolved = replace(
            self,
            bucket_by=_resolve_column_name(schema, self.bucket_by, "distribution key"),
            sort_by=[key.name for key in sort_keys],
            partition_by=_resolve_column_name(
                schema, self.partition_by, "partition column"
            ),
        )
        if resolved.partition_by is not None:
            data_type = schema.require(resolved.partition_by).data_type
            if not isinstance(data_type, DateType | IntegralType | BooleanType):
                raise DeclarationError(
                    "a partition column is a date, an integer or a boolean"
                )
            if resolved.partition_by in (resolved.bucket_by, *resolved.sort_by):
                raise DeclarationError(
                    "a partition column cannot be a distribution or sort key"
                )
        return resolved


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, keys and layout.

    Keys are informational and not enforced; ``quayside.operators.keys`` audits them.
    """

    schema: Schema
    primary_key: str | None = None
    foreign_keys: ForeignKey | Sequence[ForeignKey] = ()
    layout: Layout = Layout()

    def __post_init__(self):
        schema = self.schema
        foreign_keys = tuple(
            replace(key, column=schema.require(key.column, "foreign key").name)
            for key in coerce_to_tuple(self.foreign_keys, ForeignKey, "foreign_keys")
        )
        object.__setattr__(
            self,
            "primary_key",
            _resolve_column_name(schema, self.primary_key, "primary key"),
        )
        object.__setattr__(self, "foreign_keys", foreign_keys)
        object.__setattr__(self, "layout", self.layout.bound_to(schema))

    def extended_by(self, schema: Schema) -> "TableDefinition":
        """Return a copy with the new columns from ``schema`` appended.

        Schema evolution is additive only: existing columns, types, keys and layout are unchanged.
        """
        return replace(self, schema=self.schema.extended_by(schema))

    def without_bins(self) -> "TableDefinition":
        """Return a copy without bin boundaries, so that a full rewrite can recompute them."""
        return replace(self, layout=replace(self.layout, bins=()))


def _resolve_column_name(schema: Schema, name: str | None, role: str) -> str | None:
    return None if name is None else schema.require(name, role).name
