"""What a delivery changes: counts and stored rows, on hand-made deliveries."""

from __future__ import annotations

import os

from podium.plans import changes, importing
from podium.sources.sinks import latest_version
from tests.frames import entries, lookup


def _changes(spark, scratch, loaded, new_rows):
    codes = lookup(spark, ("AAA", "Alpha", ""))
    before = importing.import_model(loaded, codes, os.path.join(scratch, "model"), audit=False)
    got = changes.refresh_changes(before, loaded, new_rows, codes, os.path.join(scratch, "changes"))
    return {r["table"]: (r["n_added"], r["n_removed"]) for r in got.collect()}


def test_late_and_new_rows(spark, scratch):
    loaded = entries(spark, {"id": 1, "year": 2000, "city": "Northtown"}, {"id": 2, "year": 2000, "city": "Northtown"})
    new_rows = entries(
        spark,
        # An earlier edition of a known athlete, with another age and height.
        {"id": 1, "year": 1996, "age": 21, "height": 179, "city": "Easton"},
        # A smaller city of a known edition, a code that the lookup lacks, and a repeated entry.
        {"id": 2, "year": 2000, "city": "Midtown"},
        {"id": 3, "year": 2000, "noc": "BBB", "city": "Northtown"},
        {"id": 3, "year": 2000, "noc": "BBB", "city": "Northtown"},
        # Purged before it can change anything.
        {"id": 9, "year": 1900},
    )
    got = _changes(spark, scratch, loaded, new_rows)
    assert got == {"team": (1, 0), "edition": (2, 1), "athlete": (2, 1), "contest": (0, 0), "participation": (4, 0)}
    stored = latest_version(spark, os.path.join(scratch, "changes"), marker="athlete/removed/_SUCCESS")
    assert [(r["athlete_id"], r["age"]) for r in spark.read.parquet(f"{stored}/athlete/removed").collect()] == [(1, 25)]
    assert [r["city"] for r in spark.read.parquet(f"{stored}/edition/removed").collect()] == ["Northtown"]


def test_a_new_contest_can_match_loaded_rows(spark, scratch):
    # The loaded label has two blanks, so it equals no contest until a sport named like its start arrives.
    loaded = entries(spark, {"id": 1, "sport": "Row", "event": "Rowing Men's Eights"})
    new_rows = entries(spark, {"id": 2, "sport": "Rowing", "event": "Rowing Men's Eights"})
    got = _changes(spark, scratch, loaded, new_rows)
    assert got["contest"] == (1, 0) and got["participation"] == (2, 0)


def test_nothing_delivered_changes_nothing(spark, scratch):
    loaded = entries(spark, {"id": 1})
    assert set(_changes(spark, scratch, loaded, loaded.limit(0)).values()) == {(0, 0)}
