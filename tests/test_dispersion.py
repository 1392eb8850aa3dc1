"""Spread of the athletes' measures, against numbers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from podium import jobs
from podium.plans import dispersion, model, report
from tests.frames import entries, lookup


def _by_measure(spark, *rows):
    m = model.normalize(entries(spark, *rows), lookup(spark, ("AAA", "Alpha", "")))
    return {(r["measure"], r["sex"]): r for r in dispersion.measure_dispersion(m).collect()}


def test_quartiles_and_deviation(spark):
    weights = ["50.00", "60.00", "70.50", "80.00"]
    rows = [{"id": i, "weight": Decimal(w), "age": 30, "height": None} for i, w in enumerate(weights)]
    # The heaviest athlete has a second entry and so counts twice.
    got = _by_measure(spark, *rows, {"id": 3, "weight": Decimal("80.00"), "age": 30, "height": None, "medal": "Gold"})
    w = got["weight", "M"]
    assert (w["n"], w["minimum"], w["q1"], w["median"], w["q3"], w["maximum"]) == (5, 50.0, 60.0, 70.5, 80.0, 80.0)
    assert w["mean"] == pytest.approx(68.1) and w["stddev"] == pytest.approx(11.6808, abs=1e-4)
    assert got["age", "M"]["stddev"] == 0.0 and got["age", "M"]["n"] == 5
    assert ("height", "M") not in got


def test_even_series_and_groups_without_a_sex(spark):
    got = _by_measure(spark, {"id": 1, "sex": None, "height": 170}, {"id": 2, "sex": None, "height": 181})
    h = got["height", None]
    assert (h["q1"], h["median"], h["q3"]) == (170.0, 175.5, 181.0)


def test_agrees_with_the_edition_report(spark, sf0001):
    m = jobs.stored_model(spark, sf0001)
    row = dispersion.measure_dispersion(m).where("measure = 'weight' AND year = 1984 AND season = 'Summer' AND sex = 'M'").first()
    assert row["n"] == report.weight_count(m).first()["n"]
    assert row["median"] == report.median_weight(m).first()["median"]
