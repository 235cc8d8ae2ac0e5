"""Rule-based validation.

Rules come from either of two dialects: the ``business_rules`` map of a
pipeline spec (column -> conditions) and the ``data_validation_rules`` list of
a YAML rule file.  Both load into :class:`Rule` objects with the id
``<column>:<kind>``.  Each rule becomes one boolean Column that is TRUE exactly
when a row breaks it (never NULL), so any number of rules is evaluated in a
single scan: counts in one aggregate, quarantines in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import decimal_text, int32_text, int64_text, strict_date

# Order in which a row's failed rules are reported.
KIND_ORDER = ("required", "data_type", "valid_values", "range")

# Declared data types a rule may name, and the Spark type each reads as.
DATA_TYPES = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.DoubleType(),
    "decimal": T.DecimalType(38, 10),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}

BUSINESS_RULE_KEYS = {"required", "data_type", "valid_values", "min_value", "max_value"}
YAML_RULE_KEYS = {"column_name", "required", "data_type", "valid_values", "min_value", "max_value"}


class RuleError(ValueError):
    """A rule set that cannot be applied; raised before any job starts."""


@dataclass(frozen=True)
class Rule:
    column: str
    kind: str
    data_type: str | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None

    @property
    def rule_id(self) -> str:
        return f"{self.column}:{self.kind}"


@dataclass(frozen=True)
class RuleSet:
    """All rules of a spec, with each column's declared type."""

    rules: tuple[Rule, ...] = ()
    declared: Mapping[str, str] = field(default_factory=dict)

    @property
    def rule_ids(self) -> list[str]:
        return [r.rule_id for r in self.rules]

    def __iter__(self):
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)


def _number(value, where: str) -> float:
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise RuleError(f"{where}: bound {value!r} is not a number")
    return value


def _column_rules(column: str, spec: Mapping, where: str) -> tuple[list[Rule], str | None]:
    unknown = set(spec) - BUSINESS_RULE_KEYS - {"column_name"}
    if unknown:
        raise RuleError(f"{where}: unknown rule keys {sorted(unknown)}")
    rules: list[Rule] = []
    dtype = spec.get("data_type")
    if dtype is not None:
        if not isinstance(dtype, str) or dtype.lower() not in DATA_TYPES:
            raise RuleError(f"{where}: unknown data_type {dtype!r}")
        dtype = dtype.lower()
    required = spec.get("required", False)
    if not isinstance(required, bool):
        raise RuleError(f"{where}: required must be true or false, not {required!r}")
    if required:
        rules.append(Rule(column, "required"))
    if dtype is not None and dtype != "string":
        rules.append(Rule(column, "data_type", data_type=dtype))
    if "valid_values" in spec:
        values = spec["valid_values"]
        if not isinstance(values, (list, tuple)) or not values:
            raise RuleError(f"{where}: valid_values must be a non-empty list")
        # A NULL in the list would make every comparison unknown, so it is dropped.
        kept = tuple(v for v in values if v is not None)
        rules.append(Rule(column, "valid_values", data_type=dtype, values=kept))
    lo = spec.get("min_value")
    hi = spec.get("max_value")
    if lo is not None or hi is not None:
        lo = None if lo is None else _number(lo, where)
        hi = None if hi is None else _number(hi, where)
        if lo is not None and hi is not None and lo > hi:
            raise RuleError(f"{where}: min_value {lo} is above max_value {hi}")
        rules.append(Rule(column, "range", data_type=dtype, min_value=lo, max_value=hi))
    return rules, dtype


def rules_from_business_map(business_rules: Mapping | None) -> RuleSet:
    """Rules from a spec's ``business_rules`` map (column -> conditions)."""
    if business_rules is None:
        return RuleSet()
    if not isinstance(business_rules, Mapping):
        raise RuleError("business_rules must be a map of column to conditions")
    rules: list[Rule] = []
    declared: dict[str, str] = {}
    for column, spec in business_rules.items():
        if not isinstance(spec, Mapping):
            raise RuleError(f"business_rules.{column}: conditions must be a map")
        col_rules, dtype = _column_rules(column, spec, f"business_rules.{column}")
        rules.extend(col_rules)
        if dtype is not None:
            declared[column] = dtype
    return RuleSet(tuple(_stable_by_kind(rules)), declared)


def _stable_by_kind(rules: list[Rule]) -> list[Rule]:
    """Rules grouped by kind in report order, columns in their stated order."""
    return sorted(rules, key=lambda r: KIND_ORDER.index(r.kind))


def rules_from_yaml_list(document: Mapping | None) -> RuleSet:
    """Rules from a YAML document with a ``data_validation_rules`` list.

    A missing list means no rules.  Every condition an entry states is
    applied, including a one-sided range.
    """
    if document is None:
        return RuleSet()
    if not isinstance(document, Mapping):
        raise RuleError("a rule file must hold a map")
    entries = document.get("data_validation_rules")
    if entries is None:
        return RuleSet()
    if not isinstance(entries, list):
        raise RuleError("data_validation_rules must be a list")
    rules: list[Rule] = []
    declared: dict[str, str] = {}
    for i, entry in enumerate(entries):
        where = f"data_validation_rules[{i}]"
        if not isinstance(entry, Mapping) or not isinstance(entry.get("column_name"), str):
            raise RuleError(f"{where}: each rule needs a column_name")
        unknown = set(entry) - YAML_RULE_KEYS
        if unknown:
            raise RuleError(f"{where}: unknown rule keys {sorted(unknown)}")
        col_rules, dtype = _column_rules(entry["column_name"], entry, where)
        rules.extend(col_rules)
        if dtype is not None:
            declared[entry["column_name"]] = dtype
    return RuleSet(tuple(rules), declared)


def check_rules(rules: RuleSet, schema: T.StructType) -> None:
    """Raise when a rule names an unknown column or a list of the wrong type."""
    fields = {f.name: f.dataType for f in schema.fields}
    for rule in rules:
        if rule.column not in fields:
            raise RuleError(f"{rule.rule_id}: no column {rule.column!r} in {sorted(fields)}")
        if rule.kind == "valid_values":
            declared = rule.data_type not in (None, "string")
            is_text = isinstance(fields[rule.column], T.StringType) and not declared
            if declared and isinstance(DATA_TYPES[rule.data_type], (T.IntegerType, T.LongType, T.DoubleType)):
                for v in rule.values:
                    if isinstance(v, (bool, str)):
                        raise RuleError(f"{rule.rule_id}: value {v!r} is not a number")
                continue
            for v in rule.values:
                if is_text and not isinstance(v, str):
                    # YAML reads yes/no/010 as booleans and numbers; refuse the surprise.
                    raise RuleError(f"{rule.rule_id}: value {v!r} is not text")
                if isinstance(fields[rule.column], T.NumericType) and (
                    isinstance(v, (bool, str))
                ):
                    raise RuleError(f"{rule.rule_id}: value {v!r} is not a number")


def typed_value(column: str, dtype: str | None, source_type: T.DataType) -> Column:
    """The value a column holds under its declared type; NULL when unreadable."""
    c = F.col(column)
    if dtype is None or dtype == "string":
        if dtype == "string" and not isinstance(source_type, T.StringType):
            return c.cast("string")
        return c
    target = DATA_TYPES[dtype]
    if isinstance(source_type, T.StringType):
        if isinstance(target, T.IntegerType):
            return int32_text(c)
        if isinstance(target, T.LongType):
            return int64_text(c)
        if isinstance(target, T.DoubleType):
            return decimal_text(c)
        if isinstance(target, T.DecimalType):
            # Read exactly; the same texts count as numbers as for a double.
            return F.when(decimal_text(c).isNotNull(), F.trim(c).try_cast(target))
        if isinstance(target, T.DateType):
            return strict_date(c)
        if isinstance(target, T.BooleanType):
            return F.lower(F.trim(c)).try_cast("boolean")
    if isinstance(target, (T.IntegerType, T.LongType)) and isinstance(
        source_type, (T.FloatType, T.DoubleType, T.DecimalType)
    ):
        # A fractional number is not an integer: 1.7 must not pass as 1.
        as_int = c.try_cast(target)
        return F.when(as_int.cast("double") == c.cast("double"), as_int)
    return c.try_cast(target)


def _range_value(rule: Rule, source_type: T.DataType) -> Column:
    if rule.data_type not in (None, "string"):
        return typed_value(rule.column, rule.data_type, source_type)
    if isinstance(source_type, T.StringType):
        return decimal_text(rule.column)
    return F.col(rule.column)


def violation(rule: Rule, schema: T.StructType) -> Column:
    """TRUE when a row breaks the rule, FALSE otherwise (never NULL).

    NULL fails only ``required``; a value that cannot be read fails only
    ``data_type`` when a type is declared, and fails ``range`` when a range is
    set on text, undeclared or declared ``string``.  Bounds are inclusive; NaN exceeds every bound.
    """
    source_type = schema[rule.column].dataType
    c = F.col(rule.column)
    if rule.kind == "required":
        return c.isNull()
    if rule.kind == "data_type":
        return c.isNotNull() & typed_value(rule.column, rule.data_type, source_type).isNull()
    if rule.kind == "valid_values":
        if rule.data_type not in (None, "string"):
            # Compared as the declared type; unreadable values fail data_type only.
            v = typed_value(rule.column, rule.data_type, source_type)
            return F.coalesce(v.isNotNull() & ~v.isin(list(rule.values)), F.lit(False))
        return F.coalesce(c.isNotNull() & ~c.isin(list(rule.values)), F.lit(False))
    if rule.kind == "range":
        v = _range_value(rule, source_type)
        outside = F.lit(False)
        if rule.min_value is not None:
            outside = outside | (v < F.lit(rule.min_value))
        if rule.max_value is not None:
            outside = outside | (v > F.lit(rule.max_value))
        if rule.data_type not in (None, "string"):
            return F.coalesce(v.isNotNull() & outside, F.lit(False))
        return c.isNotNull() & (v.isNull() | F.coalesce(outside, F.lit(False)))
    raise RuleError(f"unknown rule kind {rule.kind!r}")


def violations_column(df: DataFrame, rules: RuleSet) -> Column:
    """Array of the ids of the rules a row breaks, in report order.

    Built with ``concat`` of one- or zero-element arrays, which stays inside
    whole-stage code generation (unlike a lambda over the array).
    """
    empty = F.array().cast("array<string>")
    if not len(rules):
        return empty
    return F.concat(
        *[F.when(violation(r, df.schema), F.array(F.lit(r.rule_id))).otherwise(empty) for r in rules]
    )


def any_violation(df: DataFrame, rules: RuleSet) -> Column:
    """TRUE when a row breaks at least one rule; a plain boolean for splitting rows."""
    bad = F.lit(False)
    for r in rules:
        bad = bad | violation(r, df.schema)
    return bad


def apply_declared_types(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace each declared column by its typed value.

    Done before any user filter sees the data, so a comparison such as
    ``column2 > 50`` works on integers and cannot fail on dirty text.
    """
    replaced = {
        column: typed_value(column, dtype, df.schema[column].dataType)
        for column, dtype in rules.declared.items()
        if dtype != "string" or not isinstance(df.schema[column].dataType, T.StringType)
    }
    return df.withColumns(replaced) if replaced else df


def enforce(df: DataFrame, rules: RuleSet, violations: str = "violations") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted with declared types, rejected with raw values).

    The split is one boolean per row; only rejected rows build the
    ``violations`` array of rule ids.  Accepted plus rejected is the input.
    """
    check_rules(rules, df.schema)
    bad = any_violation(df, rules)
    accepted = apply_declared_types(df.filter(~bad), rules)
    rejected = df.filter(bad).withColumn(violations, violations_column(df, rules))
    return accepted, rejected


def rule_offenders(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows that break one rule, all columns unchanged."""
    check_rules(RuleSet((rule,)), df.schema)
    return df.filter(violation(rule, df.schema))


def count_violations(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Failing rows per rule in one aggregate over one scan.

    Returns (rule_id, violations, failed) with every rule present, zeros kept.
    """
    check_rules(rules, df.schema)
    if not len(rules):
        return df.sparkSession.createDataFrame([], "rule_id string, violations bigint, failed boolean")
    counts = df.agg(
        *[
            F.count_if(violation(r, df.schema)).alias(f"_n{i}")
            for i, r in enumerate(rules)
        ]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"_n{i}").alias("violations"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    ).select("r.rule_id", "r.violations")
    return stacked.withColumn("failed", F.col("violations") > 0)


def offending_rows(df: DataFrame, rules: RuleSet, rule_id: str = "rule_id") -> DataFrame:
    """One row per (input row, broken rule), the input columns unchanged."""
    check_rules(rules, df.schema)
    cols = df.columns
    return (
        df.filter(any_violation(df, rules))
        .withColumn("_failed", violations_column(df, rules))
        .select(F.explode("_failed").alias(rule_id), *cols)
    )


def validation_samples(
    df: DataFrame, rules: RuleSet, order_by: Iterable[str], sample: int = 20
) -> DataFrame:
    """Up to ``sample`` offending rows per rule in a repeatable order.

    The per-rule limit is a ranking window with a row-number bound, which
    Spark evaluates as a group limit before the shuffle, so each task ships
    at most ``sample`` rows per rule no matter how many rows offend.
    """
    order = list(order_by)
    offenders = offending_rows(df, rules)
    w = Window.partitionBy("rule_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        offenders.withColumn("sample_no", F.row_number().over(w))
        .filter(F.col("sample_no") <= sample)
        .select("rule_id", "sample_no", *df.columns)
    )


def failure_values(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct offending values per rule with their row counts: (rule_id, value, rows).

    The value is the rule column's value as text (NULL for a missing value).
    One scan; the counts are partial aggregates, so a value repeated in a
    third of all rows costs no more than any other.
    """
    check_rules(rules, df.schema)
    hits = F.array(
        *[
            F.when(
                violation(r, df.schema),
                F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.column).cast("string").alias("value")),
            )
            for r in rules
        ]
    )
    return (
        df.filter(any_violation(df, rules))
        .select(F.explode(hits).alias("h"))
        .filter(F.col("h").isNotNull())
        .groupBy("h.rule_id", "h.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
