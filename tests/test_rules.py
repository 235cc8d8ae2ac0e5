"""Validation rules and pipeline specs on small hand-built rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.rules import (
    Rule,
    RuleError,
    RuleSet,
    count_violations,
    enforce,
    rule_offenders,
    rules_from_business_map,
    rules_from_yaml_list,
    validation_samples,
)
from sluice.operators.relational import apply_filters
from sluice.plans.pipeline import plan_pipeline, run_pipeline, run_pipelines
from sluice.plans.spec import SpecError, TableRef, load_spec, parse_spec
from sluice.session import new_run_dir
from sluice.sources.writers import read_back, write_target

YAML_RULES = {
    "data_validation_rules": [
        {"column_name": "column1", "valid_values": ["a", "b", "c"]},
        {"column_name": "column2", "min_value": -100, "max_value": 100},
    ]
}


@pytest.fixture(scope="module")
def f2(spark):
    rows = [(1, "a", -100), (2, "c", 100), (3, "A", 0), (4, "b", 101), (5, "z", -101), (6, None, None)]
    return spark.createDataFrame(rows, "row_id int, column1 string, column2 int")


def test_yaml_rules_report_each_violation(spark, f2):
    rules = rules_from_yaml_list(YAML_RULES)
    counts = {r["rule_id"]: (r["violations"], r["failed"]) for r in count_violations(f2, rules).collect()}
    assert counts == {"column1:valid_values": (2, True), "column2:range": (2, True)}
    bad1 = sorted(r["row_id"] for r in rule_offenders(f2, rules.rules[0]).collect())
    bad2 = sorted(r["row_id"] for r in rule_offenders(f2, rules.rules[1]).collect())
    assert bad1 == [3, 5] and bad2 == [4, 5]


def test_missing_rule_list_means_no_rules(spark, f2):
    assert len(rules_from_yaml_list({})) == 0
    assert count_violations(f2, rules_from_yaml_list({"other": 1})).count() == 0


def test_one_sided_range_is_applied(spark, f2):
    rules = rules_from_yaml_list({"data_validation_rules": [{"column_name": "column2", "min_value": 0}]})
    assert sorted(r["row_id"] for r in rule_offenders(f2, rules.rules[0]).collect()) == [1, 5]


def test_range_and_values_on_one_rule_both_apply(spark, f2):
    rules = rules_from_yaml_list(
        {"data_validation_rules": [{"column_name": "column1", "valid_values": ["a", "b"], "min_value": 0}]}
    )
    assert [r.kind for r in rules] == ["valid_values", "range"]


@pytest.mark.parametrize(
    "doc",
    [
        {"data_validation_rules": [{"column_name": "column2", "min_value": 5, "max_value": 1}]},
        {"data_validation_rules": [{"column_name": "column2", "maximum": 5}]},
        {"data_validation_rules": [{"valid_values": ["a"]}]},
        {"data_validation_rules": [{"column_name": "column2", "min_value": "0"}]},
    ],
)
def test_bad_rule_lists_raise(doc):
    with pytest.raises(RuleError):
        rules_from_yaml_list(doc)


def test_unknown_column_and_yaml_booleans_raise_before_a_job(spark, f2):
    with pytest.raises(RuleError):
        count_violations(f2, RuleSet((Rule("nope", "required"),)))
    # YAML reads an unquoted yes as a boolean, which cannot match text.
    with pytest.raises(RuleError):
        count_violations(f2, rules_from_yaml_list({"data_validation_rules": [
            {"column_name": "column1", "valid_values": [True, "b"]}]}))


def test_null_in_allowed_list_is_dropped(spark, f2):
    rules = rules_from_yaml_list({"data_validation_rules": [{"column_name": "column1", "valid_values": ["a", None]}]})
    assert count_violations(f2, rules).first()["violations"] == 4


def test_validation_samples_are_capped_and_ordered(spark):
    rows = spark.createDataFrame([(i, "z") for i in range(50)], "row_id int, column1 string")
    rules = rules_from_yaml_list({"data_validation_rules": [{"column_name": "column1", "valid_values": ["a"]}]})
    got = validation_samples(rows, rules, ["row_id"], 20).orderBy("sample_no").collect()
    assert [r["row_id"] for r in got] == list(range(20))
    assert [r["sample_no"] for r in got] == list(range(1, 21))


F3_ROWS = [
    ("value", "51", "2024-04-01"),
    ("value", "100", "2024-04-02"),
    ("value", "50", "2024-04-01"),
    ("other", "75", "2024-04-01"),
    ("value", "101", "2024-04-01"),
    ("value", "abc", "2024-04-01"),
    ("value", "60.5", "2024-04-01"),
    (None, None, "2024-04-01"),
]


def _spec_doc(source, target, **extra):
    doc = {
        "pipeline_name": "sample_pipeline",
        "source_table": {"name": "src", "location": source, "format": "parquet"},
        "target_table": {"name": "tgt", "location": target, "format": "parquet", "partition_by": ["date_column"]},
        "business_rules": {
            "column1": {"required": True, "data_type": "string"},
            "column2": {"required": True, "data_type": "integer", "min_value": 0, "max_value": 100},
        },
        "filters": ["column1 = 'value'", "column2 > 50"],
    }
    doc.update(extra)
    return doc


@pytest.fixture(scope="module")
def f3_source(spark):
    path = new_run_dir(spark, "test-f3") + "/source"
    spark.createDataFrame(F3_ROWS, "column1 string, column2 string, date_column string").withColumn(
        "date_column", F.to_date("date_column")
    ).write.parquet(path)
    return path


def test_pipeline_counts_target_and_quarantine(spark, f3_source):
    out = new_run_dir(spark, "test-f3-run")
    spec = parse_spec(_spec_doc(f3_source, out + "/target",
                                rejects_table={"location": out + "/rejects", "format": "parquet"}))
    counts = run_pipeline(spark, spec)
    assert (counts.rows_read, counts.rows_rejected, counts.rows_filtered, counts.rows_written) == (8, 4, 2, 2)
    source = spark.read.parquet(f3_source)
    target = read_back(spark, out + "/target", plan_pipeline(spec, source).kept.schema)
    assert dict(target.dtypes)["column2"] == "int"
    assert sorted((r["column2"], str(r["date_column"])) for r in target.collect()) == [
        (51, "2024-04-01"), (100, "2024-04-02")]
    rejects = {(r["column2"], tuple(r["violations"])) for r in spark.read.parquet(out + "/rejects").collect()}
    assert rejects == {
        ("101", ("column2:range",)),
        ("abc", ("column2:data_type",)),
        ("60.5", ("column2:data_type",)),
        (None, ("column1:required", "column2:required")),
    }


def test_overlapping_target_is_refused(spark, f3_source):
    spec = parse_spec(_spec_doc(f3_source, f3_source + "/inside"))
    with pytest.raises(SpecError):
        run_pipeline(spark, spec)


@pytest.mark.parametrize(
    "change",
    [
        {"extra_key": 1},
        {"business_rules": {"column2": {"required": True, "min_value": 5, "max_value": 1}}},
        {"business_rules": {"column2": {"data_type": "integr"}}},
        {"business_rules": {"column2": {"mandatory": True}}},
        {"filters": "column1 = 'value'"},
    ],
)
def test_bad_specs_raise_on_load(f3_source, change):
    with pytest.raises(SpecError):
        parse_spec(_spec_doc(f3_source, "/nowhere/target", **change))


def test_unknown_column_in_rules_or_filters_raises_before_a_job(spark, f3_source):
    spec = parse_spec(_spec_doc(f3_source, "/nowhere/t", business_rules={"nope": {"required": True}}))
    with pytest.raises(SpecError):
        plan_pipeline(spec, spark.read.parquet(f3_source))
    spec = parse_spec(_spec_doc(f3_source, "/nowhere/t", filters=["nope > 1"]))
    with pytest.raises(SpecError):
        plan_pipeline(spec, spark.read.parquet(f3_source))


def test_filters_are_parsed_one_by_one(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "a int, b string")
    kept = apply_filters(df, ["a = 1 OR a = 3", "b IS NOT NULL"])
    assert [r["a"] for r in kept.collect()] == [1]
    assert apply_filters(df, []).count() == 3


def test_enforce_keeps_every_row_once(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,), ("300",), (" 7 ",)], "v string")
    rules = rules_from_business_map({"v": {"required": True, "data_type": "integer", "max_value": 100}})
    acc, rej = enforce(df, rules)
    assert sorted(r["v"] for r in acc.collect()) == [1, 7]
    assert rej.count() == 3


def test_run_pipelines_rejects_duplicate_names(spark, f3_source, tmp_path):
    out = new_run_dir(spark, "test-dupes")
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text(json.dumps(_spec_doc(f3_source, out + "/" + name)))
    with pytest.raises(SpecError):
        run_pipelines(spark, str(tmp_path))
    assert not os.path.exists(out)


def test_spec_placeholders_are_filled(tmp_path, f3_source):
    doc = _spec_doc("${src}", "${out}/t")
    (tmp_path / "s.json").write_text(json.dumps(doc))
    spec = load_spec(str(tmp_path / "s.json"), {"src": f3_source, "out": "/x"})
    assert spec.source.location == f3_source and spec.target.location == "/x/t"
    with pytest.raises(SpecError):
        load_spec(str(tmp_path / "s.json"), {"src": f3_source})


def test_daily_appends_happen_once(spark, f3_source):
    from sluice.plans.spec_jobs import append_runs_by_day

    out = new_run_dir(spark, "test-append")
    rows = spark.read.parquet(f3_source).withColumn(
        "ingested_at", F.to_timestamp_ntz(F.concat(F.col("date_column").cast("string"), F.lit(" 08:00:00")))
    )
    spec = parse_spec(_spec_doc(f3_source, out + "/unused"))
    name = "daily_test_" + out.rsplit("/", 1)[-1][:8]
    append_runs_by_day(spark, spec, rows.filter(F.col("date_column") == "2024-04-01"), name, out + "/t")
    assert spark.table(name).count() == 1
    append_runs_by_day(spark, spec, rows, name, out + "/t")
    append_runs_by_day(spark, spec, rows, name, out + "/t")
    assert sorted(r["column2"] for r in spark.table(name).collect()) == [51, 100]
    # As after a stop before the days were recorded: they run again and replace their own rows.
    again = name + "_again"
    spark.catalog.createTable(again, path=out + "/t", source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {again}")
    append_runs_by_day(spark, spec, rows, again, out + "/restarted")
    assert sorted(r["column2"] for r in spark.table(again).collect()) == [51, 100]


def test_a_catalog_target_keeps_partitions_it_does_not_write(spark):
    name = "kept_" + new_run_dir(spark, "test-kept").rsplit("/", 1)[-1][:8]
    target = TableRef(name, None, "table", ("p",), "overwrite", dynamic=True)
    for rows in ([("a", "01"), ("b", "02")], [("c", "02")]):
        write_target(spark.createDataFrame(rows, "v string, p string"), target)
    assert sorted(map(tuple, spark.table(name).collect())) == [("a", "01"), ("c", "02")]


def test_allowed_values_compare_the_declared_type(spark):
    df = spark.createDataFrame([("1",), (" 2 ",), ("3",), ("x",), (None,)], "v string")
    rules = rules_from_business_map({"v": {"data_type": "integer", "valid_values": [1, 2]}})
    counts = {r["rule_id"]: r["violations"] for r in count_violations(df, rules).collect()}
    assert counts == {"v:data_type": 1, "v:valid_values": 1}
    with pytest.raises(RuleError):
        count_violations(df, rules_from_business_map({"v": {"data_type": "integer", "valid_values": ["1"]}}))


def test_command_line_runs_a_spec(spark, f3_source, tmp_path, capsys):
    from sluice.__main__ import main

    out = new_run_dir(spark, "test-cli")
    (tmp_path / "s.json").write_text(json.dumps(_spec_doc("${src}", "${out}/t")))
    main([str(tmp_path / "s.json"), "--var", f"src={f3_source}", "--var", f"out={out}"])
    line = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (line["rows_read"], line["rows_rejected"], line["rows_filtered"], line["rows_written"]) == (8, 4, 2, 2)


def test_partitioned_quarantine_counts_the_same(spark, f3_source):
    out = new_run_dir(spark, "test-f3-parted")
    spec = parse_spec(_spec_doc(f3_source, out + "/target", rejects_table={
        "location": out + "/rejects", "format": "parquet", "partition_by": ["date_column"]}))
    counts = run_pipeline(spark, spec)
    assert (counts.rows_read, counts.rows_rejected, counts.rows_filtered, counts.rows_written) == (8, 4, 2, 2)
    assert spark.read.parquet(out + "/rejects").count() == 4


def test_csv_source_and_catalog_target(spark, tmp_path):
    # A made-up delivered CSV file for the test.
    src = tmp_path / "in.csv"
    src.write_text("column1,column2,date_column\nvalue,51,2024-04-01\nvalue,abc,2024-04-01\nother,70,2024-04-02\n")
    name = "csv_target_" + new_run_dir(spark, "test-csv").rsplit("/", 1)[-1][:8]
    doc = _spec_doc(str(src), "unused")
    doc["source_table"] = {"name": "incoming", "location": str(src), "format": "csv"}
    doc["target_table"] = {"name": name, "format": "table", "partition_by": ["date_column"]}
    counts = run_pipeline(spark, parse_spec(doc))
    assert (counts.rows_read, counts.rows_rejected, counts.rows_filtered, counts.rows_written) == (3, 1, 1, 1)
    assert [(r["column2"], r["date_column"]) for r in spark.table(name).collect()] == [(51, "2024-04-01")]
    run_pipeline(spark, parse_spec(doc))  # overwrite: a rerun replaces rather than adds
    assert spark.table(name).count() == 1


def test_catalog_source(spark, f3_source):
    name = "catalog_src_" + new_run_dir(spark, "test-catalog-src").rsplit("/", 1)[-1][:8]
    spark.catalog.createTable(name, path=f3_source, source="parquet")
    out = new_run_dir(spark, "test-catalog-out")
    doc = _spec_doc("unused", out + "/t")
    doc["source_table"] = {"name": name, "format": "table"}
    counts = run_pipeline(spark, parse_spec(doc))
    assert (counts.rows_read, counts.rows_written) == (8, 2)


def test_declared_types_beyond_integer(spark):
    text = spark.createDataFrame(
        [("1", "1.5", "2024-02-29", "true", "99999999999"),
         ("x", "1e2", "2024-02-30", "maybe", "-5"),
         (None, "NaN", "2024/03/01", " FALSE ", "1.0")],
        "a string, d string, day string, flag string, big string",
    )
    rules = rules_from_business_map({
        "d": {"data_type": "double"}, "day": {"data_type": "date"},
        "flag": {"data_type": "boolean"}, "big": {"data_type": "long"},
    })
    counts = {r["rule_id"]: r["violations"] for r in count_violations(text, rules).collect()}
    assert counts == {"d:data_type": 1, "day:data_type": 2, "flag:data_type": 1, "big:data_type": 1}
    accepted, _ = enforce(text.drop("a"), rules)
    import datetime as dt

    assert [tuple(r) for r in accepted.collect()] == [(1.5, dt.date(2024, 2, 29), True, 99999999999)]
    assert dict(accepted.dtypes) == {"d": "double", "day": "date", "flag": "boolean", "big": "bigint"}
    numbers = spark.createDataFrame([(1.0,), (1.7,), (None,), (3e10,)], "v double")
    as_int = rules_from_business_map({"v": {"data_type": "integer"}})
    assert count_violations(numbers, as_int).first()["violations"] == 2
