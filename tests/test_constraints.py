"""The constrained model: offending rows go, each with its rule, and the audits find nothing in the rest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import audits, constraints, model
from podium.schema import MODEL_TABLES
from tests.frames import entries, lookup


def _removed(spark, stored, name):
    rows = constraints.read_removed(spark, stored.location, name)
    return sorted((r["rule"], r["n_rows"]) for r in rows.collect())


def test_cascade_on_planted_rows(spark, scratch):
    # Made-up entries: a repeated one, a wrong season, a wrong sex, an unknown team and a NULL year.
    rows = entries(
        spark,
        {"id": 1}, {"id": 1}, {"id": 1}, {"id": 1, "medal": "Gold"},
        {"id": 2, "season": "summer"},
        {"id": 3, "sex": "X"},
        {"id": 4, "team": None},
        {"id": 5, "year": None},
        {"id": 6, "sex": None},
    )
    m = model.normalize(rows, lookup(spark, ("AAA", "Alpha", ""), ("AAA", "Alfa", "")))
    stored, removed = constraints.constrain_model(m, os.path.join(scratch, "m"))
    assert stored.rows == {"team": 1, "edition": 1, "athlete": 5, "contest": 1, "participation": 2}
    assert removed == {"team": 3, "edition": 2, "athlete": 1, "contest": 0, "participation": 7}
    # The country that stays is the smaller text.
    assert [r["country"] for r in stored.team.collect()] == ["Alfa"]
    assert _removed(spark, stored, "edition") == [("bad_value", 1), ("null_key", 1)]
    assert _removed(spark, stored, "athlete") == [("bad_value", 1)]
    assert _removed(spark, stored, "participation") == [
        ("no_parent_athlete", 1), ("no_parent_edition", 1), ("null_key", 1), ("null_key", 1), ("repeated_key", 3),
    ]
    kept = sorted((r["athlete_id"], r["medal"]) for r in stored.participation.collect())
    assert kept == [(1, "Gold"), (6, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audits_find_nothing_and_no_row_is_lost(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    m = jobs.stored_model(spark, path)
    stored, removed = constraints.constrain_model(m, scratch)
    assert audits.audit_primary_keys(stored).isEmpty()
    assert audits.audit_foreign_keys(stored).isEmpty()
    assert audits.audit_domains(stored).isEmpty()
    for name in MODEL_TABLES:
        columns = m.table(name).columns
        gone = constraints.read_removed(spark, stored.location, name)
        repeated = gone.select(*columns, F.explode(F.sequence(F.lit(1), "n_rows"))).select(columns)
        together = stored.table(name).unionByName(repeated)
        assert together.exceptAll(m.table(name)).isEmpty() and m.table(name).exceptAll(together).isEmpty()
        assert removed[name] == repeated.count()


def test_a_second_run_keeps_the_same_rows(spark, sf0001, scratch):
    m = jobs.stored_model(spark, sf0001)
    first, _ = constraints.constrain_model(m, scratch)
    shuffled = model.Model(**{n: t.repartition(5) for n, t in m.tables().items()}, rows=m.rows)
    second, _ = constraints.constrain_model(shuffled, scratch)
    for name in MODEL_TABLES:
        assert first.table(name).exceptAll(second.table(name)).isEmpty()


def test_empty_tables_are_stored(spark, scratch):
    m = model.normalize(entries(spark, {}).limit(0), lookup(spark, ("AAA", "Alpha", "")))
    got = constraints.enforce_constraints(m, scratch).collect()
    assert [(r["n_kept"], r["n_removed"]) for r in got] == [(0, 0)] * 5
