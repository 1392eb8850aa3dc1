"""Integrity audits find planted violations, pass clean input, and let NULL
through everywhere except in primary keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from podium.operators import audits as ops
from podium.plans import audits, model
from tests.frames import entries, lookup


def test_primary_key_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, t string")
    got = sorted(tuple(r) for r in ops.audit_primary_key(df, ["k", "t"]).collect())
    assert got == [('[1,"a"]', 2, False), ("[2,null]", 1, True)]


def test_only_suspect_rows_are_grouped_by_a_wide_key(spark):
    rows = [(k, f"text {k}") for k in range(50)] + [(7, "text 7"), (None, "text 8"), (9, None)]
    df = spark.createDataFrame(rows, "k int, t string")
    suspects = ops.suspect_rows(df, ["k", "t"])
    assert sorted(map(str, map(tuple, suspects.collect()))) == ["(7, 'text 7')", "(7, 'text 7')", "(9, None)", "(None, 'text 8')"]
    want = sorted(map(str, ops.audit_primary_key(df, ["k", "t"]).collect()))
    assert sorted(map(str, ops.audit_primary_key(suspects, ["k", "t"]).collect())) == want and len(want) == 3


def test_foreign_key_lets_null_parts_pass(spark):
    child = spark.createDataFrame([(1, "x"), (2, None), (9, "y"), (9, "y")], "k int, t string")
    parent = spark.createDataFrame([(1, "x")], "k int, t string")
    got = [tuple(r) for r in ops.audit_foreign_key(child, parent, ["k", "t"]).collect()]
    assert got == [('[9,"y"]', 2)]


def test_domain_lets_null_pass_and_is_exact(spark):
    df = spark.createDataFrame([("Summer",), ("summer",), (None,), ("Winter ",), ("summer",)], "s string")
    got = sorted(tuple(r) for r in ops.audit_domain(df, "s", ("Summer", "Winter")).collect())
    assert got == [("Winter ", 1), ("summer", 2)]


def test_column_limits_count_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 3,), ("abcd",), (None,)], "s string")
    got = [tuple(r) for r in ops.audit_column_limits(df, [("s", 3)]).collect()]
    assert got == [("s", 3, 1)]


def test_model_audits_on_planted_rows(spark):
    rows = entries(
        spark,
        {"id": 1, "season": "summer"},
        {"id": 1, "season": "summer"},
        {"id": 2, "sex": "X", "weight": Decimal("60.00")},
    )
    m = model.normalize(rows, lookup(spark, ("AAA", "A", "")))
    pk = {(r["table"], r["key_value"]) for r in audits.audit_primary_keys(m).collect()}
    assert ("participation", '[1,"Lightweight","Judo","Men",2000,"summer","AAA","Team A"]') in pk
    assert audits.audit_foreign_keys(m).count() == 0
    dom = sorted((r["table"], r["value"], r["n_rows"]) for r in audits.audit_domains(m).collect())
    assert dom == [("athlete", "X", 1), ("edition", "summer", 1)]
    lengths = {r["column"]: r["n_over"] for r in audits.audit_column_limits(rows, lookup(spark, ("AAAA", None, ""))).collect()}
    assert lengths["noc"] == 1 and lengths["name"] == 0
    assert audits.audit_lookup_codes(rows.where(F.col("id") == 2), lookup(spark, ("BBB", "B", ""))).collect()[0]["noc"] == "AAA"


def test_merged_foreign_key_audit_updates_stored_orphans(spark):
    rows = entries(spark, {"id": 1}, {"id": 2})
    m = model.normalize(rows, lookup(spark, ("AAA", "A", "")))
    # Stored orphans: athlete 2 (now has a row) and athlete 5 (still missing).
    previous = spark.createDataFrame(
        [("athlete", "[2]", 3), ("athlete", "[5]", 1)], "link string, key_value string, n_rows bigint"
    )
    base = m.participation.where(F.col("athlete_id") == 1)
    added = base.withColumn("athlete_id", F.lit(5).cast("bigint")).unionByName(
        base.withColumn("athlete_id", F.lit(7).cast("bigint"))
    ).unionByName(base.withColumn("athlete_id", F.lit(7).cast("bigint")))
    got = sorted(tuple(r) for r in audits.merged_foreign_key_audit(previous, m, added).collect())
    assert got == [("athlete", "[5]", 2), ("athlete", "[7]", 2)]


def test_merged_key_audit_recounts_touched_keys(spark):
    rows = entries(spark, {"id": 1}, {"id": 2}, {"id": 2})
    m = model.normalize(rows, lookup(spark, ("AAA", "A", "")))
    previous = audits.audit_primary_keys(m)
    added = m.participation.where(F.col("athlete_id") == 1)
    got = sorted(map(tuple, audits.merged_fact_key_audit(previous, m.participation, added).collect()))
    grown = model.Model(**{**m.tables(), "participation": m.participation.unionByName(added)})
    want = sorted(map(tuple, audits.audit_primary_keys(grown, ("participation",)).collect()))
    assert got == want and len(got) == 2
