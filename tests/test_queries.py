"""Medal, cohort, report and trend queries on small models with hand-computed answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from podium.plans import checks, medals, model, report
from tests.frames import entries, lookup

CODES = [("FRA", "France", ""), ("ESP", "Spain", ""), ("FR2", "France", ""), ("NUL", None, "")]


def _model(spark, *rows):
    return model.normalize(entries(spark, *rows), lookup(spark, *CODES))


def test_team_medal_counts_once_per_member(spark):
    m = _model(spark, *[{"id": i, "noc": "FRA", "medal": "Gold"} for i in range(5)])
    assert medals.medals_by_country(m).collect()[0]["n_medals"] == 5
    assert medals.golds_by_country(m).collect()[0]["n_golds"] == 5


def test_medal_text_is_not_normalised(spark):
    m = _model(spark, {"id": 1, "noc": "FRA", "medal": "gold"}, {"id": 2, "noc": "FRA", "medal": "Gold "})
    assert medals.golds_by_country(m).count() == 0
    assert medals.medals_by_country(m).collect()[0]["n_medals"] == 2


def test_country_switchers(spark):
    m = _model(
        spark,
        {"id": 1, "noc": "FRA", "year": 2000},
        {"id": 1, "noc": "ESP", "year": 2004},
        {"id": 2, "noc": "FRA", "team": "A", "year": 2000},
        {"id": 2, "noc": "FRA", "team": "B", "year": 2004},
        {"id": 3, "noc": "FRA", "year": 2000},
        {"id": 3, "noc": "FR2", "year": 2004},
        {"id": 4, "noc": "FRA", "year": 2000},
        {"id": 4, "noc": "NUL", "year": 2004},
    )
    assert [r["athlete_id"] for r in medals.country_switchers(m, "France").collect()] == [1]


def test_veterans_keep_sports_without_medals(spark):
    m = _model(spark, {"id": 1, "age": 50, "sport": "Judo"}, {"id": 2, "age": 49, "sport": "Polo", "event": "Polo Men's Polo"})
    assert [tuple(r) for r in medals.veteran_medals_by_sport(m).collect()] == [("Judo", 0)]


def test_contests_by_edition_counts_entries_and_contests(spark):
    m = _model(spark, *[{"id": i} for i in range(3)])
    (row,) = medals.contests_by_edition(m).collect()
    assert (row["n_entries"], row["n_contests"]) == (3, 1)


def test_top_k_ties_break_on_smaller_id(spark):
    m = _model(spark, {"id": 2}, {"id": 1})
    assert [r["athlete_id"] for r in report.top_athletes(m, k=1).collect()] == [1]
    shares = report.top_athletes_sex_share(m, k=4).collect()
    assert [(r["sex"], r["pct"]) for r in shares] == [("M", 50.0)]


def test_mean_age_rounds_half_up_from_the_exact_value(spark):
    rows = [{"id": i, "age": 20, "year": 1984} for i in range(199)] + [{"id": 999, "age": 21, "year": 1984}]
    m = _model(spark, *rows)
    (row,) = report.mean_age_comparison(m).collect()
    assert row["everyone"] == pytest.approx(20.01)
    assert row["medalists"] is None


def test_median_and_slice_of_weights(spark):
    weights = ["70", "71", "72", "80", None]
    m = _model(spark, *[{"id": i, "year": 1984, "weight": Decimal(w) if w else None} for i, w in enumerate(weights)])
    assert report.median_weight(m).collect()[0]["median"] == 71.5
    assert [r["weight"] for r in report.weight_slice(m, offset=1, limit=2).collect()] == [Decimal("71.00"), Decimal("72.00")]
    assert report.weight_slice(m, offset=10).count() == 0
    assert report.weight_count(m).collect()[0]["n"] == 4


def test_median_of_empty_series_is_null(spark):
    m = _model(spark, {"id": 1, "year": 2000})
    assert report.median_weight(m).collect()[0]["median"] is None


def test_modal_country_breaks_ties_by_name(spark):
    m = _model(spark, {"id": 1, "noc": "FRA", "year": 1984}, {"id": 2, "noc": "ESP", "year": 1984})
    assert report.modal_country(m).collect()[0]["country"] == "France"


def test_volumes_count_equal_tables_each(spark):
    m = _model(spark, {"id": 1})
    rows = {r["table"]: r for r in checks.table_volumes(m).collect()}
    assert rows["total"]["n_rows"] == sum(rows[t]["n_rows"] for t in ("team", "edition", "athlete", "contest", "participation"))
    assert rows["athlete"]["n_bytes"] == len("1,Ana Example,M,25,180,75.00")


def test_sorted_weights_split_long_runs(spark, monkeypatch):
    monkeypatch.setattr(report, "RUN_LENGTH", 3)
    weights = ["70"] * 7 + ["60", "80", None]
    m = _model(spark, *[{"id": i, "year": 1984, "weight": Decimal(w) if w else None} for i, w in enumerate(weights)])
    got = [r["weight"] for r in report.sorted_weights(m).collect()]
    assert got == [Decimal("60.00")] + [Decimal("70.00")] * 7 + [Decimal("80.00")]


def test_country_summary_agrees_with_the_medal_tables(spark, sf001):
    from podium.sources.tables import read_entry_rows, read_noc_codes

    m = model.normalize(read_entry_rows(spark, sf001), read_noc_codes(spark, sf001))
    summary = {r["country"]: r for r in medals.country_summary(m).collect()}
    entries_ = dict(tuple(r) for r in medals.entries_by_country(m).collect())
    golds = dict(tuple(r) for r in medals.golds_by_country(m).collect())
    medal_counts = dict(tuple(r) for r in medals.medals_by_country(m).collect())
    assert set(summary) == set(entries_)
    for country, r in summary.items():
        assert r["n_golds"] <= r["n_medals"] <= r["n_entries"]
        assert r["n_entries"] == entries_[country]
        assert r["n_golds"] == golds.get(country, 0)
        assert r["n_medals"] == medal_counts.get(country, 0)
