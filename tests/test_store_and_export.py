"""Stored tables, repeatable imports, refreshes and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from decimal import Decimal

from podium.plans import audits, importing, model, refresh
from podium.schema import LINE_SCHEMA, MODEL_TABLES
from podium.sources.delivered import load_entry_lines
from podium.sources.sinks import export_query_csv, read_csv_export, version_paths
from podium.sources.tables import read_entry_lines, read_entry_rows, read_noc_codes
from tests.frames import entries, lookup


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_csv_round_trip_keeps_null_empty_quotes_and_blanks(spark, scratch):
    # Made-up values chosen to stress CSV quoting.
    values = [("a", 1), ("", 2), (" lead", 3), ("trail ", 4), ('q"uote, comma', 5), ("NA", 6), ("é ü", 7), (None, None)]
    df = spark.createDataFrame(values, "s string, n int")
    path = os.path.join(scratch, "out")
    export_query_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_import_twice_stores_identical_tables(spark, sf0001, scratch):
    raw, codes = read_entry_rows(spark, sf0001), read_noc_codes(spark, sf0001)
    first = _rows(importing.import_and_normalize(raw, codes, scratch))
    stored = {name: _rows(importing.load_model(spark, scratch).table(name)) for name in MODEL_TABLES}
    second = _rows(importing.import_and_normalize(raw, codes, scratch))
    assert first == second
    again = importing.load_model(spark, scratch)
    for name in MODEL_TABLES:
        assert _rows(again.table(name)) == stored[name], name
    lazy = model.normalize(raw, codes)
    assert _rows(lazy.participation) == stored["participation"]
    assert spark.read.parquet(os.path.join(again.location, "_audit", "primary_keys")).count() > 0
    assert again.rows == {name: len(stored[name]) for name in MODEL_TABLES}


def test_import_audits_do_not_remove_rows(spark, scratch):
    rows = entries(spark, {"id": 1}, {"id": 1}, {"id": None})
    m = importing.import_model(rows, lookup(spark, ("AAA", "A", "")), scratch)
    assert m.rows["participation"] == 3
    # One athlete row per distinct id, plus one for the NULL id.
    assert m.rows["athlete"] == 2
    audit = spark.read.parquet(os.path.join(m.location, "_audit", "primary_keys")).collect()
    assert {r["table"] for r in audit} >= {"participation", "athlete"}


def test_refresh_appends_each_line_once(spark, sf0001, scratch):
    raw, codes = read_entry_rows(spark, sf0001), read_noc_codes(spark, sf0001)
    lines = read_entry_lines(spark, sf0001)
    first = _rows(refresh.refresh_model(raw, lines, codes, scratch))
    second = _rows(refresh.refresh_model(raw, lines, codes, scratch))
    assert first == second
    loaded = spark.read.parquet(os.path.join(scratch, "deliveries"))
    assert loaded.count() == lines.where("line_no > 1").count()


def test_refresh_takes_new_lines_only(spark, scratch):
    # Made-up delivery lines for the test.
    header = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal"
    line = '5,"N","M",20,170,60.0,"T","AAA","2000 Summer",2000,"Summer","C","Judo","Judo Men\'s X",NA'
    now = dt.datetime(2020, 1, 1)
    first = spark.createDataFrame([(1, "a.csv", 1, now, header), (2, "a.csv", 2, now, line)], LINE_SCHEMA)
    both = spark.createDataFrame(
        [(1, "a.csv", 1, now, header), (2, "a.csv", 2, now, line), (3, "b.csv", 1, now, header), (4, "b.csv", 2, now, line)],
        LINE_SCHEMA,
    )
    base = entries(spark, {"id": 1, "weight": Decimal("70.00")})
    codes = lookup(spark, ("AAA", "A", ""))
    refresh.refresh_model(base, first, codes, scratch)
    counts = dict(refresh.refresh_model(base, both, codes, scratch).collect())
    assert counts["participation"] == 3


def test_incomplete_model_version_is_not_read(spark, scratch):
    rows = entries(spark, {"id": 1}, {"id": 2})
    done = importing.import_model(rows, lookup(spark, ("AAA", "A", "")), scratch, audit=False)
    # A later version whose write stopped before its row counts were stored.
    broken = os.path.join(scratch, "v=99999999999999999999-stopped")
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(broken, "team"))
    again = importing.load_model(spark, scratch)
    assert again.location == done.location
    assert again.rows == done.rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_merges_to_the_same_model_as_a_full_import(spark, data_root, folder, scratch):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    raw, codes = read_entry_rows(spark, path), read_noc_codes(spark, path)
    lines = read_entry_lines(spark, path)
    files = sorted(r["file"] for r in lines.select("file").distinct().collect())
    early = lines.where(lines["file"].isin(files[: len(files) // 2]))
    refresh.refresh_model(raw, early, codes, scratch)
    merged = dict(refresh.refresh_model(raw, lines, codes, scratch).collect())
    merged_model = importing.load_model(spark, os.path.join(scratch, "model"))
    assert len(version_paths(spark, os.path.join(scratch, "model"), "_counts/_SUCCESS")) == 2
    # The merged version lists the imported fact and one new part; nothing is copied.
    parts = spark.read.parquet(os.path.join(merged_model.location, importing.FACT_PARTS)).collect()
    assert len(parts) == 2
    staging = raw.unionByName(load_entry_lines(lines))
    full = importing.import_model(staging, codes, os.path.join(scratch, "full"), audit=False)
    for name in MODEL_TABLES:
        assert merged[name] == full.rows[name], name
        assert _rows(merged_model.table(name)) == _rows(full.table(name)), name
    # The key audit merged from the stored one equals a full audit.
    merged_keys = spark.read.parquet(os.path.join(merged_model.location, "_audit", "primary_keys"))
    assert _rows(merged_keys) == _rows(audits.audit_primary_keys(full))
    assert merged_keys.where("table = 'participation'").count() > 0
    merged_links = spark.read.parquet(os.path.join(merged_model.location, "_audit", "foreign_keys"))
    assert _rows(merged_links) == _rows(audits.audit_foreign_keys(full))


def test_refresh_matches_stored_rows_to_new_contests(spark, scratch):
    # Made-up rows: the stored row's label also fits the contest a new line brings.
    header = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal"
    line = '2,"N","M",20,170,60.0,"T","AAA","2000 Summer",2000,"Summer","C","Polo","Polo Men\'s",NA'
    now = dt.datetime(2020, 1, 1)
    base = entries(spark, {"id": 1, "sport": "Polo", "event": "Polo Men's Polo"})
    codes = lookup(spark, ("AAA", "A", ""))
    nothing = spark.createDataFrame([(1, "a.csv", 1, now, header)], LINE_SCHEMA)
    first = dict(refresh.refresh_model(base, nothing, codes, scratch).collect())
    assert first["participation"] == 1
    lines = spark.createDataFrame([(1, "a.csv", 1, now, header), (2, "a.csv", 2, now, line)], LINE_SCHEMA)
    merged = dict(refresh.refresh_model(base, lines, codes, scratch).collect())
    assert (merged["contest"], merged["participation"]) == (2, 2)
    fact = importing.load_model(spark, os.path.join(scratch, "model")).participation
    assert sorted((r["athlete_id"], r["discipline"]) for r in fact.collect()) == [(1, ""), (1, "Polo")]
