"""Cleaning and normalisation rules on small hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from podium.plans import model
from tests.frames import entries, lookup


def test_purge_keeps_rows_whose_test_is_null(spark):
    rows = entries(
        spark,
        {"id": 1, "year": 1919, "sport": "Judo"},
        {"id": 2, "year": 1920, "sport": "Judo"},
        {"id": 3, "year": None, "sport": "Judo"},
        {"id": 4, "year": None, "sport": "Art Competitions"},
        {"id": 5, "year": 2000, "sport": None},
        {"id": 6, "year": 2000, "sport": "art competitions"},
    )
    kept = sorted(r["id"] for r in model.purge_entries(rows).collect())
    assert kept == [2, 3, 5, 6]


def test_backfill_adds_each_missing_code_once(spark):
    rows = entries(spark, {"id": 1, "noc": "NEW"}, {"id": 2, "noc": "NEW"}, {"id": 3, "noc": None}, {"id": 4, "noc": "OLD"})
    codes = lookup(spark, ("OLD", "Oldland", ""), (None, "Nowhere", ""))
    full = model.backfill_lookup(codes, rows).collect()
    assert sorted((r["noc"] or "", r["region"] or "") for r in full) == [("", "Nowhere"), ("NEW", ""), ("OLD", "Oldland")]
    added = [r for r in full if r["noc"] == "NEW"][0]
    assert added["region"] is None and added["notes"] is None


def test_athlete_attributes_come_from_one_row(spark):
    rows = entries(
        spark,
        {"id": 7, "year": 2004, "age": 24, "height": 171},
        {"id": 7, "year": 2000, "age": None, "height": 170},
        {"id": 7, "year": None, "age": 10, "height": 150},
    )
    (a,) = model.build_athlete(rows).collect()
    assert (a["age"], a["height"]) == (None, 170)


def test_athlete_ties_break_on_later_columns(spark):
    rows = entries(
        spark,
        {"id": 8, "year": 2000, "age": 20, "name": "Bo", "weight": Decimal("80.00")},
        {"id": 8, "year": 2000, "age": 20, "name": "Al", "weight": None},
    )
    (a,) = model.build_athlete(rows).collect()
    assert (a["name"], a["weight"]) == ("Al", None)


def test_edition_takes_smallest_city_and_keeps_null_groups(spark):
    rows = entries(
        spark,
        {"year": 1956, "season": "Summer", "city": "Zeta"},
        {"year": 1956, "season": "Summer", "city": "Alpha"},
        {"year": 1956, "season": "summer", "city": None},
        {"year": None, "season": "Summer", "city": "Nulltown"},
    )
    got = sorted((r["year"] or 0, r["season"], r["city"] or "") for r in model.build_edition(rows).collect())
    assert got == [(0, "Summer", "Nulltown"), (1956, "Summer", "Alpha"), (1956, "summer", "")]


def test_team_rows_follow_the_lookup(spark):
    rows = entries(spark, {"noc": "TWO", "team": "T"}, {"noc": "TWO", "team": None}, {"noc": None, "team": "X"})
    codes = lookup(spark, ("TWO", "Country A", ""), ("TWO", "Country B", "note"), ("UNUSED", "Nope", ""))
    got = sorted((r["team"] or "", r["country"]) for r in model.build_team(rows, codes).collect())
    assert got == [("", "Country A"), ("", "Country B"), ("T", "Country A"), ("T", "Country B")]


def test_lookup_notes_become_empty_text(spark):
    codes = lookup(spark, ("A", None, None), (None, "R", "n"))
    got = sorted((r["noc"] or "", r["region"] or "", r["notes"]) for r in model.lookup_with_notes(codes).collect())
    assert got == [("", "R", "n"), ("A", "", "")]


def test_normalize_invariants_on_sample(spark, sf0001):
    from podium.sources.tables import read_entry_rows, read_noc_codes

    raw = read_entry_rows(spark, sf0001)
    m = model.normalize(raw, read_noc_codes(spark, sf0001))
    athletes = m.athlete.count()
    assert athletes == m.athlete.select("athlete_id").distinct().count()
    assert athletes == model.purge_entries(raw).select("id").distinct().count()
    editions = m.edition.count()
    assert editions == m.edition.select("year", "season").distinct().count()
    fact = m.participation.count()
    dropped = model.dropped_entries(model.purge_entries(raw), m.contest).count()
    assert fact > 0 and dropped > 0
    assert fact + dropped >= model.purge_entries(raw).count()


def test_repartitioned_input_gives_the_same_model(spark, sf0001):
    from podium.schema import MODEL_TABLES
    from podium.sources.tables import read_entry_rows, read_noc_codes

    raw, codes = read_entry_rows(spark, sf0001), read_noc_codes(spark, sf0001)
    one = model.normalize(raw, codes)
    other = model.normalize(raw.repartition(7, "name"), codes.repartition(3))
    for name in MODEL_TABLES:
        assert sorted(map(repr, one.table(name).collect())) == sorted(map(repr, other.table(name).collect())), name


def test_entries_by_country_covers_every_matched_entry(spark, sf0001):
    from pyspark.sql import functions as F

    from podium.plans import medals
    from podium.sources.tables import read_entry_rows, read_noc_codes

    m = model.normalize(read_entry_rows(spark, sf0001), read_noc_codes(spark, sf0001))
    total = medals.entries_by_country(m).agg(F.sum("n_entries")).collect()[0][0]
    assert total == medals.with_country(m).count()
    assert total >= m.participation.where(F.col("noc").isNotNull() & F.col("team").isNotNull()).count()
