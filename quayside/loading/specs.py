"""Build load tasks from declarative specs, such as table rows or entries in a JSON file.

A spec requires ``db_name``, ``table_name`` and ``key_prefix``. Other fields are optional and use
their default when null. Option values and column names are case-insensitive.

``file_format``      a ``type`` from ``FORMATS`` and that format's options. Defaults to text
                     delimited by ``|`` without quoting.
``manifest``         true if ``key_prefix`` is the object key of a manifest.
``skip_folders``     names of folders under the prefix that contain incomplete output.
``origin_schema``    the object key of a schema file, or an inline schema. Defaults to the existing
                     table's columns.
``schema_location``  ``store`` (default) for a schema file, or ``local`` for an inline schema.
``load_type``        ``append`` (default), ``truncate``, ``rebuild`` or ``upsert``.
``primary_key``      the table's primary key, used to match rows in an upsert.
``incremental_key``  the version column for an upsert.
``foreign_keys``     one or a list of ``{column_name, reftable, ref_column}``.
``distkey``          the distribution key, hashed into ``buckets`` buckets.
``sortkey``          one or a list of sort keys; ``sort_type`` sets the sort style.
``once_per_run``     a series name that makes retries idempotent: each run is loaded only once.
``copy_options``     the ``ValueRules`` settings, plus ``max_rejects``, ``allow_empty`` and
                     ``statistics``.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from quayside.errors import DeclarationError
from quayside.loading.schedule import InvalidTask
from quayside.plans.definition import ForeignKey, Layout, choice, coerce_to_tuple
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema, SchemaLike
from quayside.plans.task import LoadTask, ValueRules
from quayside.sources.columnar import Columnar
from quayside.sources.delimited import Delimited
from quayside.sources.files import FileFormat, Files
from quayside.sources.fixed_width import FixedWidth
from quayside.sources.json_lines import JsonLines
from quayside.sources.manifest import Manifest
from quayside.sources.multiline_csv import MultilineCsv
from quayside.sources.records import Source

LOAD_TYPES = ("append", "truncate", "rebuild", "upsert")
SCHEMA_LOCATIONS = ("store", "local")
FORMATS = {
    "delimited": Delimited,
    "fixed_width": FixedWidth,
    "json": JsonLines,
    "multiline_csv": MultilineCsv,
    "orc": partial(Columnar, "orc"),
    "parquet": partial(Columnar, "parquet"),
}

_REQUIRED_FIELDS = ("db_name", "table_name", "key_prefix")
_OPTIONAL_FIELDS = (
    "spec_id",
    "file_format",
    "manifest",
    "skip_folders",
    "origin_schema",
    "schema_location",
    "load_type",
    "primary_key",
    "incremental_key",
    "foreign_keys",
    "distkey",
    "buckets",
    "sortkey",
    "sort_type",
    "once_per_run",
    "copy_options",
)
_RULE_FIELDS = tuple(rule.name for rule in dataclasses.fields(ValueRules))
_SETTING_FIELDS = ("max_rejects", "allow_empty", "statistics")
_FOREIGN_KEY_FIELDS = ("column_name", "reftable", "ref_column")


def task_from_spec(
    spec: Mapping,
    source_factory: Callable[[Mapping], Source],
    schema_root: str,
    run: date | None = None,
    allowed_types: Sequence[str] | None = None,
) -> LoadTask | InvalidTask:
    """Build a ``LoadTask`` from ``spec``, or an ``InvalidTask`` if validation fails.

    ``source_factory`` builds the source and usually comes from ``make_file_source_factory``.
    Schema keys are relative to ``schema_root``. If a ``run`` date is given, the prefix and the
    schema key are treated as templates.
    """
    table = f"{spec.get('db_name')}.{spec.get('table_name')}"
    try:
        spec = _validate_fields(spec, "a spec", _REQUIRED_FIELDS, _OPTIONAL_FIELDS)
        options = _validate_fields(
            spec.get("copy_options", {}),
            "copy_options",
            (),
            _RULE_FIELDS + _SETTING_FIELDS,
        )
        series = spec.get("once_per_run")
        return LoadTask(
            table,
            source_factory(spec),
            schema=_parse_schema(spec, schema_root),
            mode=choice(spec.get("load_type", "append"), LOAD_TYPES, "load_type"),
            key=spec.get("primary_key"),
            version=spec.get("incremental_key"),
            foreign_keys=_parse_foreign_keys(spec.get("foreign_keys") or ()),
            layout=Layout(
                bucket_by=spec.get("distkey"),
                buckets=spec.get("buckets", Layout.buckets),
                sort_by=spec.get("sortkey") or (),
                sort_style=spec.get("sort_type", Layout.sort_style),
            ),
            rules=ValueRules(
                **{name: options[name] for name in _RULE_FIELDS if name in options}
            ),
            runs=run or (),
            allowed_types=allowed_types,
            receipts=Receipt.for_run(run, series) if run and series else (),
            **{name: options[name] for name in _SETTING_FIELDS if name in options},
        )
    except DeclarationError as error:
        return InvalidTask(table, str(error))


def make_file_source_factory(root: str) -> Callable[[Mapping], Source]:
    """Return a factory for sources in the landing area ``root``, using a spec's ``file_format``."""

    def build_source(spec: Mapping) -> Source:
        source_args = (
            root,
            spec["key_prefix"],
            _parse_file_format(spec.get("file_format")),
        )
        if spec.get("manifest"):
            return Manifest(*source_args)
        return Files(*source_args, skip_folders=spec.get("skip_folders", ()))

    return build_source


def _validate_fields(
    entry: Mapping, label: str, required: tuple, optional: tuple = ()
) -> dict:
    """Validate and return the non-null fields of ``entry``. Reject unknown names to catch typos."""
    if not isinstance(entry, Mapping):
        raise DeclarationError(f"{label} must be an object, got {entry!r}")
    provided = {name: value for name, value in entry.items() if value is not None}
    if missing := [
        name for name in required if not isinstance(provided.get(name), str)
    ]:
        raise DeclarationError(f"{label} needs a text for {', '.join(missing)}")
    if unknown := [name for name in provided if name not in required + optional]:
        raise DeclarationError(f"{label} has no field {', '.join(unknown)}")
    return provided


def _parse_file_format(entry: Mapping | None) -> FileFormat:
    if entry is None:
        return Delimited("|", quote=None)
    if not isinstance(entry, Mapping):
        raise DeclarationError(f"file_format must be an object, got {entry!r}")
    settings = dict(entry)
    format_name = choice(
        settings.pop("type", None), list(FORMATS), "the type of file_format"
    )
    try:
        return FORMATS[format_name](**settings)
    except TypeError as error:
        raise DeclarationError(
            f"these are not the settings of {format_name}: {settings}"
        ) from error


def _parse_schema(spec: Mapping, schema_root: str) -> SchemaLike | None:
    location = choice(
        spec.get("schema_location", "store"), SCHEMA_LOCATIONS, "schema_location"
    )
    origin = spec.get("origin_schema")
    if origin is None:
        return None
    if location == "store":
        return f"{schema_root}/{origin}"
    return (
        Schema.from_json(origin)
        if isinstance(origin, str)
        else Schema.from_entries(origin)
    )


def _parse_foreign_keys(entries: Mapping | Sequence[Mapping]) -> list[ForeignKey]:
    entries = coerce_to_tuple(entries, Mapping, "foreign_keys")
    fk_specs = (
        _validate_fields(entry, "a foreign key", _FOREIGN_KEY_FIELDS)
        for entry in entries
    )
    return [
        ForeignKey(*(fk_spec[name] for name in _FOREIGN_KEY_FIELDS))
        for fk_spec in fk_specs
    ]
