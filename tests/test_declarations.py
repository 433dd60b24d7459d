"""Tests that schemas, layouts and tasks are validated at declaration time."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from quayside import (
    DeclarationError,
    Delimited,
    ForeignKey,
    Layout,
    LoadTask,
    Receipt,
    Schema,
    TableDefinition,
)
from quayside.plans.templates import render
from quayside.plans.types import Field

SCHEMA = Schema.of(Id="int8", at="timestamp", name="text")


@pytest.mark.parametrize(
    ("declared", "type_sql", "width", "required", "default"),
    [
        ("int4", "int", None, False, None),
        ("FLOAT", "double", None, False, None),
        ("Double  Precision not  null", "double", None, True, None),
        ("NUMERIC (12, 2)", "decimal(12,2)", None, False, None),
        ("character varying(16) DEFAULT 'not null'", "string", 16, False, "not null"),
        (
            "text DEFAULT 'a default ''b''' NOT NULL",
            "string",
            None,
            True,
            "a default 'b'",
        ),
        ("int2 NOT NULL DEFAULT -5", "smallint", None, True, "-5"),
        ("timestamp DEFAULT NULL", "timestamp_ntz", None, False, None),
        ("timestamptz", "timestamp", None, False, None),
    ],
)
def test_parses_warehouse_types(declared, type_sql, width, required, default):
    field = Field.parse("c", declared)
    assert (field.type_sql, field.width, field.required) == (type_sql, width, required)
    assert (field.default, field.declared) == (default, declared)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "declared",
    [
        "",
        "time",
        "numeric",
        "numeric(39,0)",
        "numeric(2,3)",
        "varchar(0)",
        "array<nothing>",
        "int4 UNIQUE",
        "int4; DROP TABLE t",
        "int2 DEFAULT 40000",
        "varchar(1) DEFAULT 'é'",
        "timestamp DEFAULT now()",
    ],
)
def test_rejects_unknown_types_and_invalid_defaults(declared):
    with pytest.raises(DeclarationError):
        Schema.of(c=declared)


def test_schema_json_accepts_single_and_double_quotes():
    assert Schema.from_json(SCHEMA.to_json()) == SCHEMA
    assert Schema.from_json("""[{'name': "o'clock", 'type': 'int4'}]""").names == [
        "o'clock"
    ]
    assert Schema.from_json(r"""[{'name': 'o\'"\\', 'type': 'int4'}]""").names == [
        "o'\"\\"
    ]


@pytest.mark.parametrize(
    "document",
    [
        "",
        "[]",
        '[{"name": "a", "ty',
        '{"name": "a", "type": "int4"}',
        '[{"name": "a"}]',
        '[{"name": "a", "type": "int4"},]',
        "{'name': 'a', 'type': 'int4'}, {'name': 'b', 'type': 'int4'}",
        "[{'name': 'a' 'b', 'type': 'int4'}]",
        '[{"name": 1, "type": "int4"}]',
        '[{"name": "a", "type": "int4"}, {"name": "A", "type": "int4"}]',
    ],
)
def test_rejects_invalid_schema_json(document):
    with pytest.raises(DeclarationError):
        Schema.from_json(document)


@pytest.mark.usefixtures("spark")
def test_spark_schema_round_trips_through_json():
    struct = StructType.fromDDL(
        "a decimal(9,3), b map<string,array<int>>, c struct<`x y`:date>"
    )
    assert Schema.from_json(Schema.from_spark(struct).to_json()).to_spark() == struct


def test_keys_are_normalized_to_schema_column_case():
    layout = Layout(bucket_by="ID", sort_by="AT", sort_style="INTERLEAVED")
    definition = TableDefinition(SCHEMA, "id", ForeignKey("iD", "d.p", "id"), layout)
    assert definition.primary_key == definition.foreign_keys[0].column == "Id"
    assert (definition.layout.bucket_by, definition.layout.sort_by) == ("Id", ("at",))
    assert not definition.layout.interleaved


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Layout(bucket_by=["id", "at"]),
        lambda: Layout(sort_by=5),
        lambda: Layout(sort_style="spiral"),
        lambda: Layout(sort_by=["a", "b"], sort_style="interleaved", bin_bits=32),
        lambda: TableDefinition(SCHEMA, "absent"),
        lambda: TableDefinition(SCHEMA, layout=Layout(bucket_by="id,at")),
        lambda: TableDefinition(SCHEMA, layout=Layout(sort_by="id,at")),
        lambda: TableDefinition(SCHEMA, layout=Layout(partition_by="name")),
        lambda: TableDefinition(SCHEMA, foreign_keys=ForeignKey("absent", "d.p", "id")),
        lambda: LoadTask("d.t", None, mode="merge"),
        lambda: LoadTask("d.t", None, mode="upsert", key="id"),
        lambda: LoadTask("d.t", None, mode="upsert", version="at"),
        lambda: LoadTask("d.t", None, foreign_keys="id"),
        lambda: Delimited(delimiter="||"),
        lambda: Receipt("Has Spaces"),
        lambda: render("tickets/{day}", date(2024, 3, 1)),
    ],
)
def test_rejects_invalid_declarations(declare):
    with pytest.raises(DeclarationError):
        declare()


def test_templates_support_date_formats():
    assert render("t/{ds}/{ds:%Y/%m/%d}", date(2024, 3, 1)) == "t/2024-03-01/2024/03/01"
