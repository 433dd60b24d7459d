"""Test config-driven load jobs against an in-memory reference model of the warehouse."""

import json
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest

from quayside.helpdesk import schedules
from quayside.helpdesk.declarations import FEED_FORMATS, RUNS
from quayside.helpdesk.workspace import input_path
from tests import model
from tests.support import collect_rows


@dataclass
class InMemoryTable:
    types: dict[str, str] = field(default_factory=dict)
    rows: list[dict] = field(default_factory=list)


class Inputs:
    def __init__(self, data_dir: str):
        self.read = lambda name: pq.read_table(input_path(data_dir, name)).to_pylist()
        self.documents = {
            doc["schema_key"]: doc["doc_text"] for doc in self.read("schema_docs")
        }
        self.records = [
            (feed, line["object_key"], line["raw_line"])
            for feed in FEED_FORMATS
            for line in self.read(feed)
            if line["object_key"].rpartition("/")[2][0] not in "_."
            and line["raw_line"].strip(" ")
            and (feed, line["line_no"]) != ("payment_lines", 1)
        ]

    def batch(
        self, prefix: str, types: dict[str, str], truncate: bool
    ) -> tuple[list[dict], int]:
        """Parse the records under ``prefix`` and return the valid rows and the reject count."""
        rows, reject_count = [], 0
        for feed, _, line in (
            record for record in self.records if record[1].startswith(prefix)
        ):
            try:
                if feed == "ticket_lines":
                    raw_row = model.parse_json_fields(line)
                else:
                    dialect = (",", '"') if feed == "payment_lines" else ("|", None)
                    fields = model.parse_delimited_fields(line, len(types), *dialect)
                    raw_row = dict(zip(types, fields, strict=True))
                values = [
                    model.parse_value(raw_row.get(n), t, truncate)
                    for n, t in types.items()
                ]
                rows.append(dict(zip(types, values, strict=True)))
            except model.RejectError:
                reject_count += 1
        return rows, reject_count


def parse_declared_types(schema_doc: str | None) -> dict[str, str] | None:
    try:
        return {
            c["name"]: c["type"]
            for c in json.loads((schema_doc or "").replace("'", '"'))
        }
    except ValueError:
        return None


def run_spec(
    spec: dict, table: InMemoryTable, inputs: Inputs
) -> tuple[str, int | None]:
    mode = (spec["load_type"] or "append").lower()
    location = (spec["schema_location"] or "store").lower()
    origin_schema = spec["origin_schema"]
    options = spec["copy_options"] or {}
    schema_doc = (
        origin_schema if location == "local" else inputs.documents.get(origin_schema)
    )
    declared_types = (
        table.types if origin_schema is None else parse_declared_types(schema_doc)
    )
    primary_key = spec["primary_key"]
    incremental_key = spec["incremental_key"]
    key_columns = {
        primary_key,
        incremental_key,
        spec["distkey"],
        *(spec["sortkey"] or ()),
    }
    key_columns |= {
        foreign_key["column_name"] for foreign_key in spec["foreign_keys"] or ()
    }
    if not (
        mode in ("append", "truncate", "rebuild", "upsert")
        and location in ("store", "local")
        and (spec["sort_type"] or "compound").lower() in ("compound", "interleaved")
        and (mode != "upsert" or (primary_key and incremental_key))
        and declared_types
        and key_columns - {None} <= set(declared_types)
    ):
        return "refused", None

    existing_types = {} if mode == "rebuild" else table.types
    types = {
        name: existing_types.get(name, dtype) for name, dtype in declared_types.items()
    }
    rows, reject_count = inputs.batch(
        spec["key_prefix"], types, bool(options.get("truncate_strings"))
    )
    if not (rows or reject_count) or reject_count > (options.get("max_rejects") or 0):
        return "failed", reject_count
    table.types = existing_types | types
    if mode == "upsert":
        table.rows = model.upsert(table.rows, rows, primary_key, incremental_key)
    else:
        table.rows = table.rows + rows if mode == "append" else rows
    return "loaded", reject_count


@pytest.fixture(scope="module")
def inputs(data_dir):
    return Inputs(data_dir)


def test_load_from_specs_matches_reference_model(spark, data_dir, inputs):
    tables, expected_log = {}, []
    for spec in sorted(inputs.read("load_specs"), key=lambda spec: spec["spec_id"]):
        table = tables.setdefault(
            f"{spec['db_name']}.{spec['table_name']}".lower(), InMemoryTable()
        )
        outcome = run_spec(spec, table, inputs)
        table_state = (
            (len(table.rows), ",".join(table.types)) if table.types else (None, None)
        )
        expected_log.append((spec["spec_id"], *outcome, *table_state))
    assert {status for _, status, *_ in expected_log} == {"loaded", "failed", "refused"}
    assert collect_rows(schedules.load_from_specs(spark, data_dir)) == expected_log


def test_load_schema_per_run_evolves_schema(spark, data_dir, inputs):
    columns, rows = {}, []
    for run in RUNS:
        if schema := parse_declared_types(
            inputs.documents.get(f"schemas/tickets/{run}.json")
        ):
            columns |= {
                name: (dtype, run)
                for name, dtype in schema.items()
                if name not in columns
            }
            types = {name: columns[name][0] for name in schema}
            rows += inputs.batch(f"tickets/{run}", types, truncate=True)[0]
    non_null_counts = {
        name: sum(row.get(name) is not None for row in rows) for name in columns
    }
    assert collect_rows(schedules.load_schema_per_run(spark, data_dir)) == [
        (
            name,
            ordinal,
            *columns[name],
            non_null_counts[name],
            len(rows) - non_null_counts[name],
        )
        for ordinal, name in enumerate(columns, 1)
    ]
