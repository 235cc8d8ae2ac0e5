"""Pipeline specs: a source, business rules, SQL filters and a target.

A spec is JSON (or YAML) of this shape::

    {"pipeline_name": "...",
     "source_table": {"name": "...", "location": "...", "format": "parquet"},
     "target_table": {"name": "...", "location": "...", "format": "parquet",
                      "partition_by": ["date_column"]},
     "business_rules": {"column1": {"required": true, "data_type": "string"}},
     "filters": ["column1 = 'value'"]}

Optional extras: ``mode`` and ``dynamic_partitions`` on the target,
``options`` on either table, and ``rejects_table`` for the quarantine.
Locations may use ``${name}`` placeholders filled in at load time.  Every
problem is reported when the spec is loaded and checked, before any job.
"""

from __future__ import annotations

import json
import os
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from string import Template
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from sluice.operators.rules import RuleError, RuleSet, check_rules, rules_from_business_map

SPEC_KEYS = {"pipeline_name", "source_table", "target_table", "business_rules", "filters", "rejects_table"}
TABLE_KEYS = {"name", "location", "format", "partition_by", "mode", "dynamic_partitions", "options"}
FORMATS = {"parquet", "csv", "json", "orc", "delta", "table"}
MODES = {"overwrite", "append", "errorifexists", "ignore"}


class SpecError(ValueError):
    """A spec that cannot run."""


@dataclass(frozen=True)
class TableRef:
    name: str | None
    location: str | None
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    mode: str = "overwrite"
    dynamic: bool = False
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PipelineSpec:
    pipeline_name: str
    source: TableRef
    target: TableRef
    rules: RuleSet
    filters: tuple[str, ...] = ()
    rejects: TableRef | None = None


def _table(doc, where: str) -> TableRef:
    if not isinstance(doc, Mapping):
        raise SpecError(f"{where} must be a map")
    unknown = set(doc) - TABLE_KEYS
    if unknown:
        raise SpecError(f"{where}: unknown keys {sorted(unknown)}")
    fmt = str(doc.get("format", "parquet")).lower()
    if fmt not in FORMATS:
        raise SpecError(f"{where}: unknown format {fmt!r}")
    location = doc.get("location")
    if fmt == "table":
        location = None
    elif not isinstance(location, str) or not location:
        raise SpecError(f"{where}: location is required")
    parts = doc.get("partition_by", [])
    if isinstance(parts, str) or not all(isinstance(p, str) for p in parts):
        raise SpecError(f"{where}: partition_by must be a list of column names")
    mode = str(doc.get("mode", "overwrite")).lower()
    if mode not in MODES:
        raise SpecError(f"{where}: unknown mode {mode!r}")
    options = doc.get("options", {})
    if not isinstance(options, Mapping):
        raise SpecError(f"{where}: options must be a map")
    return TableRef(
        name=doc.get("name"),
        location=location,
        format=fmt,
        partition_by=tuple(parts),
        mode=mode,
        dynamic=bool(doc.get("dynamic_partitions", False)),
        options={str(k): str(v) for k, v in options.items()},
    )


def parse_spec(doc: Mapping) -> PipelineSpec:
    """Build a spec from its parsed JSON or YAML document."""
    if not isinstance(doc, Mapping):
        raise SpecError("a spec must be a map")
    unknown = set(doc) - SPEC_KEYS
    if unknown:
        raise SpecError(f"unknown spec keys {sorted(unknown)}")
    name = doc.get("pipeline_name")
    if not isinstance(name, str) or not name:
        raise SpecError("pipeline_name is required")
    for key in ("source_table", "target_table"):
        if key not in doc:
            raise SpecError(f"{key} is required")
    filters = doc.get("filters", [])
    if isinstance(filters, str) or not all(isinstance(f, str) and f.strip() for f in filters):
        raise SpecError("filters must be a list of SQL predicates")
    try:
        rules = rules_from_business_map(doc.get("business_rules"))
    except RuleError as exc:
        raise SpecError(str(exc)) from exc
    rejects = doc.get("rejects_table")
    return PipelineSpec(
        pipeline_name=name,
        source=_table(doc["source_table"], "source_table"),
        target=_table(doc["target_table"], "target_table"),
        rules=rules,
        filters=tuple(filters),
        rejects=None if rejects is None else _table(rejects, "rejects_table"),
    )


def parse_document(text: str, kind: str):
    """Parse JSON or YAML text."""
    if kind == "json":
        return json.loads(text)
    import yaml

    return yaml.safe_load(text)


def _kind(path: str) -> str:
    ext = os.path.splitext(path)[1].lower()
    if ext == ".json":
        return "json"
    if ext in (".yaml", ".yml"):
        return "yaml"
    raise SpecError(f"{path}: expected a .json, .yaml or .yml file")


def load_document(path: str, variables: Mapping[str, str] | None = None):
    """Read a JSON or YAML file from the driver, filling ``${name}`` placeholders."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if variables:
        try:
            text = Template(text).substitute(variables)
        except KeyError as exc:
            raise SpecError(f"{path}: no value for placeholder {exc}") from exc
    return parse_document(text, _kind(path))


def load_spec(path: str, variables: Mapping[str, str] | None = None) -> PipelineSpec:
    return parse_spec(load_document(path, variables))


def _place(location: str) -> tuple[str, str]:
    """The store and the path of a location.

    The store is empty without a host or bucket: ``/x``, ``file:/x`` and ``hdfs:///x`` may all
    be the same place, depending on the cluster's default file system.
    """
    parts = urlsplit(location.replace("s3://", "s3a://"))
    path = posixpath.normpath("/" + (parts.path if parts.scheme else os.path.abspath(location)).lstrip("/"))
    return f"{parts.scheme}://{parts.netloc}" if parts.netloc else "", path.rstrip("/") + "/"


def _stored(ref: TableRef) -> TableRef:
    """A catalog table with the location of its files, if the session knows the table."""
    spark = SparkSession.getActiveSession()
    if ref.location is not None or spark is None or not spark.catalog.tableExists(ref.name):
        return ref
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {ref.name}").filter("col_name = 'Location'").first()
    return replace(ref, location=details["data_type"]) if details else ref


def overlaps(a: TableRef, b: TableRef) -> bool:
    """True when two tables share storage (one location inside the other)."""
    a, b = _stored(a), _stored(b)
    if a.location is None or b.location is None:
        return a.location is None and b.location is None and a.name == b.name
    (store, x), (other, y) = _place(a.location), _place(b.location)
    return (store == other or not (store and other)) and (x.startswith(y) or y.startswith(x))


def check_spec(spec: PipelineSpec, source_schema: T.StructType) -> None:
    """Check a spec against its source's schema; raise on the first problem."""
    if overlaps(spec.source, spec.target):
        raise SpecError(
            f"{spec.pipeline_name}: target {spec.target.location!r} overlaps source {spec.source.location!r}"
        )
    if spec.rejects is not None and (overlaps(spec.rejects, spec.source) or overlaps(spec.rejects, spec.target)):
        raise SpecError(f"{spec.pipeline_name}: rejects table overlaps the source or target")
    try:
        check_rules(spec.rules, source_schema)
    except RuleError as exc:
        raise SpecError(f"{spec.pipeline_name}: {exc}") from exc
    names = set(source_schema.fieldNames())
    missing = [p for p in spec.target.partition_by if p not in names]
    if missing:
        raise SpecError(f"{spec.pipeline_name}: partition columns {missing} not in the source")
