"""The published state of a table at a point in time."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.names import HIDDEN_PREFIX, hidden, quoted, to_sql_literal
from quayside.operators.conform import align_to_schema
from quayside.operators.layout import Z_VALUE, get_integer_sort_columns
from quayside.plans.definition import TableDefinition
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema
from quayside.plans.types import Field

# Hidden partition column that identifies each of a table's load folders.
LOAD = hidden("load")
# Temporary column holding the ``label`` of each row's segment.
SEGMENT = hidden("segment")
# Folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Segment:
    """One catalog partition: a load folder, or a partition within it such as ``ds=2024-03-01``.

    ``load`` is the load's unique name, followed by ``+`` and the name of its subfolder.
    """

    load: str
    folder: str
    slice: str = ""

    @property
    def name(self) -> str:
        return self.load.partition("+")[0]

    @property
    def value(self) -> str:
        """The partition value as a string; empty for an unpartitioned table."""
        return self.slice.partition("=")[2]

    @property
    def label(self) -> str:
        return f"{self.load}/{self.value}"

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.slice}" if self.slice else self.folder


@dataclass(frozen=True)
class TableState:
    """A table's state at one snapshot. States are equal if no load was published between them."""

    edition: int
    generation: str
    segments: frozenset[Segment]
    definition: TableDefinition = field(compare=False)
    receipts: Mapping[str, int] = field(compare=False)
    spark: SparkSession = field(compare=False, repr=False)

    @property
    def schema(self) -> Schema:
        """The schema visible to readers, without hidden columns."""
        return drop_hidden_columns(self.definition.schema)

    def has(self, receipt: Receipt) -> bool:
        return self.receipts.get(receipt.name, -1) >= receipt.sequence

    def receipt(self, purpose: str) -> Receipt:
        """Return a receipt that makes a write to another table idempotent for these exact rows."""
        return Receipt.covering(purpose, (segment.path for segment in self.segments))

    def stored_rows(self) -> DataFrame:
        """Return the rows with all stored columns and Spark's ``_metadata``, ignoring later loads."""
        loads = (
            ", ".join(
                sorted({to_sql_literal(segment.load) for segment in self.segments})
            )
            or "NULL"
        )
        return self.spark.table(self.generation).filter(f"{LOAD} IN ({loads})")

    def rows(self) -> DataFrame:
        """Return the rows with the columns in the table definition."""
        return self.stored_rows().selectExpr(*map(quoted, self.definition.schema.names))

    def labelled_rows(self) -> DataFrame:
        """Return the stored columns plus ``SEGMENT``, which supports partition pruning."""
        partition_by = self.definition.layout.partition_by
        partition_expr = (
            f"coalesce(string({quoted(partition_by)}), '{NULL_PARTITION}')"
            if partition_by
            else "''"
        )
        labelled_df = self.stored_rows().withColumn(
            SEGMENT, F.expr(f"concat({LOAD}, '/', {partition_expr})")
        )
        return align_to_schema(labelled_df, get_stored_schema(self.definition), SEGMENT)

    def row_count(self) -> int:
        return self.stored_rows().count() if self.segments else 0


def drop_hidden_columns(schema: Schema) -> Schema:
    return Schema(
        tuple(column for column in schema if not column.name.startswith(HIDDEN_PREFIX))
    )


def get_stored_schema(definition: TableDefinition) -> Schema:
    """Return the physical schema: the declared columns plus those added by the layout."""
    schema = definition.schema
    layout = definition.layout
    layout_columns = [Z_VALUE] * layout.interleaved + [
        *get_integer_sort_columns(schema.to_spark(), layout).values()
    ]
    return Schema(
        schema.fields + tuple(Field.parse(name, "int8") for name in layout_columns)
    )


def merge_receipts(
    existing: Mapping[str, int], new_receipts: Iterable[Receipt]
) -> dict[str, int]:
    """Return the highest sequence number for each receipt name."""
    max_sequences = dict(existing)
    for receipt in new_receipts:
        max_sequences[receipt.name] = max(
            receipt.sequence, max_sequences.get(receipt.name, 0)
        )
    return max_sequences
