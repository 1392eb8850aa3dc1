"""Splitting contest labels into discipline, sport and gender, and the label
round trip that builds the fact table."""

from __future__ import annotations

from podium.plans import model
from tests.frames import entries

# (sport, event, expected discipline, expected gender, fact rows for the label)
LABELS = [
    ("Judo", "Judo Men's Lightweight", "Lightweight", "Men", 1),
    ("Basketball", "Basketball Women's Basketball", "Basketball", "Women", 1),
    ("Sailing", "Sailing Mixed Keelboat", "Keelboat", "Mixed", 1),
    ("Sailing", "Sailing Open Dinghy", "Open Dinghy", "Mixed", 0),
    ("Tennis", "Tennis Mixed Mixed Doubles", "Doubles", "Mixed", 0),
    ("Chess", "Chess Mental Sprint", "Mental Sprint", "Men", 0),
    ("Polo", "Polo Men's", "", "Men", 0),
    ("Polo", "Polo Men's Polo", "Polo", "Men", 2),
]


def _purged(spark):
    return entries(spark, *[{"id": i, "sport": s, "event": e} for i, (s, e, *_rest) in enumerate(LABELS)])


def test_contest_split(spark):
    contest = {tuple(r) for r in model.build_contest(_purged(spark)).collect()}
    expected = {(d, s, g) for s, _e, d, g, _n in LABELS}
    assert contest == expected


def test_participation_round_trip(spark):
    purged = _purged(spark)
    fact = model.build_participation(purged, model.build_contest(purged))
    counts = {}
    for r in fact.collect():
        event = next(e for i, (_s, e, *_x) in enumerate(LABELS) if i == r["athlete_id"])
        counts[event] = counts.get(event, 0) + 1
    for _s, e, _d, _g, n in LABELS:
        assert counts.get(e, 0) == n, e


def test_dropped_rows_complement_the_fact(spark):
    purged = _purged(spark)
    contest = model.build_contest(purged)
    dropped = {r["event"] for r in model.dropped_entries(purged, contest).collect()}
    assert dropped == {e for _s, e, _d, _g, n in LABELS if n == 0}


def test_gender_token_of_null_and_short_labels(spark):
    rows = entries(
        spark,
        {"sport": None, "event": "Judo Men's X"},
        {"sport": "Judo", "event": None},
        {"sport": "LongSportName", "event": "Judo"},
        {"sport": "Judo", "event": "Judo women's X"},
    )
    tokens = sorted((r["sport"] or "", r["event"] or "", r["token"]) for r in model.classify_gender(rows).collect())
    assert [t for _s, _e, t in tokens] == ["Mixed"] * 4


def test_discipline_is_cut_to_150_then_trimmed(spark):
    long = "x" * 149 + " y" * 10
    contest = model.build_contest(entries(spark, {"event": "Judo Men's " + long}))
    (row,) = contest.collect()
    # The token leaves two blanks in front; the cut happens before the trim.
    assert row["discipline"] == ("  " + long)[:150].strip(" ")
    assert len(row["discipline"]) == 148


def test_sql_functions_agree_with_the_column_rules(spark):
    from podium.functions.sql import register_functions

    register_functions(spark)
    rows = entries(spark, *[{"id": i, "sport": s, "event": e} for i, (s, e, *_rest) in enumerate(LABELS)])
    rows.createOrReplaceTempView("label_rows")
    got = {tuple(r) for r in spark.sql("SELECT sport, event, label_token(sport, event) FROM label_rows").collect()}
    want = {tuple(r) for r in model.classify_gender(rows).collect()}
    assert got == want
    assert spark.sql("SELECT gender_token(NULL) AS t").collect()[0]["t"] == "Mixed"
