"""Schemas: ordered columns, declared inline or in a JSON file stored alongside the data."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from quayside import storage
from quayside.errors import DeclarationError
from quayside.plans.types import Field

_QUOTED_STRING = re.compile(
    r""" "(?:[^"\\]|\\.)*" | '(?P<single>(?:[^'\\]|\\.)*)' """, re.VERBOSE
)


@dataclass(frozen=True)
class Schema:
    """A non-empty list of uniquely named columns. Names are case-insensitive."""

    fields: tuple[Field, ...]

    def __post_init__(self):
        if not self.fields:
            raise DeclarationError("a schema needs at least one column")
        if len({name.lower() for name in self.names}) < len(self.fields):
            raise DeclarationError(
                f"column names must differ by more than case: {self.names}"
            )

    @classmethod
    def of(cls, /, **types: str) -> "Schema":
        """Build a schema from keywords: ``Schema.of(id="int8 NOT NULL", subject="varchar(64)")``."""
        return cls(
            tuple(Field.parse(name, declaration) for name, declaration in types.items())
        )

    @classmethod
    def from_entries(cls, entries: Sequence[Mapping[str, str]]) -> "Schema":
        """Build a schema from a list such as ``[{"name": "id", "type": "int8"}]``."""
        if not (
            isinstance(entries, list | tuple)
            and all(isinstance(e, Mapping) for e in entries)
        ):
            raise DeclarationError(
                "a schema is a list of objects with a name and a type"
            )
        return cls(
            tuple(
                Field.parse(entry.get("name"), entry.get("type")) for entry in entries
            )
        )

    @classmethod
    def from_json(cls, text: str) -> "Schema":
        """Parse strict JSON, but also accept single-quoted strings, which exporters often emit."""
        try:
            entries = json.loads(
                _QUOTED_STRING.sub(_to_double_quoted, text),
                parse_constant=_reject_json_constant,
            )
        except ValueError as error:
            raise DeclarationError(
                f"the schema document is not readable: {error}"
            ) from error
        return cls.from_entries(entries)

    @classmethod
    def from_spark(cls, struct: StructType) -> "Schema":
        return cls(tuple(Field.from_spark(field) for field in struct))

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __len__(self) -> int:
        return len(self.fields)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self]

    def find(self, name: str) -> Field | None:
        return next(
            (field for field in self if field.name.lower() == name.lower()), None
        )

    def require(self, name: str, role: str = "column") -> Field:
        """Return the column ``name``, or raise an error that refers to it by ``role``."""
        field = self.find(name) if isinstance(name, str) else None
        if field is None:
            raise DeclarationError(
                f"the {role} {name!r} is not one column of {self.names}"
            )
        return field

    def select(self, *names: str) -> "Schema":
        return Schema(tuple(self.require(name) for name in names))

    def without(self, *names: str) -> "Schema":
        dropped = {self.require(name) for name in names}
        return Schema(tuple(field for field in self if field not in dropped))

    def extended_by(self, other: "Schema") -> "Schema":
        """Return a copy with the new columns from ``other`` appended in order."""
        return Schema(
            self.fields + tuple(field for field in other if not self.find(field.name))
        )

    def redeclared(self, other: "Schema") -> "Schema":
        """Return the same columns in order, using the definitions in ``other`` where present."""
        return Schema(tuple(other.find(field.name) or field for field in self))

    def to_spark(self) -> StructType:
        return StructType([StructField(field.name, field.data_type) for field in self])

    def to_json(self) -> str:
        return (
            json.dumps([{"name": f.name, "type": f.declared} for f in self], indent=2)
            + "\n"
        )

    def write(self, spark: SparkSession, path: str) -> None:
        storage.write_text(spark, path, self.to_json())


SchemaLike = Schema | StructType | Sequence[Mapping[str, str]] | str


def resolve_schema(spark: SparkSession, schema: SchemaLike) -> Schema:
    """Convert any ``SchemaLike`` to a ``Schema``. A string is treated as a schema file path."""
    if isinstance(schema, Schema):
        return schema
    if isinstance(schema, StructType):
        return Schema.from_spark(schema)
    if not isinstance(schema, str):
        return Schema.from_entries(schema)
    if not (schema and storage.is_file(spark, schema)):
        raise DeclarationError(f"there is no schema file at {schema!r}")
    return Schema.from_json(storage.read_text(spark, schema))


def _to_double_quoted(string: re.Match) -> str:
    if string["single"] is None:
        return string[0]
    replacements = {"\\'": "'", '"': '\\"'}
    content = re.sub(
        r'\\.|"', lambda match: replacements.get(match[0], match[0]), string["single"]
    )
    return f'"{content}"'


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
