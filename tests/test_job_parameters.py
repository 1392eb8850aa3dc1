"""Parameters taken from the data: leading country, leading codes, host city."""

from __future__ import annotations

from podium import jobs
from podium.plans import model
from tests.frames import entries, lookup


def _model(spark):
    rows = entries(
        spark,
        {"id": 1, "noc": "BBB", "year": 1992, "season": "Winter", "city": "Zed"},
        {"id": 2, "noc": "BBB", "year": 1992, "season": "Winter", "city": "Alb"},
        {"id": 3, "noc": "AAA", "year": 1996},
        {"id": 4, "noc": "AAA", "year": 2000},
        {"id": 5, "noc": "CCC", "year": 2000},
    )
    codes = lookup(spark, ("AAA", "Beta", ""), ("BBB", "Alpha", ""), ("CCC", "Gamma", ""))
    return model.normalize(rows, codes)


def test_leading_country_breaks_ties_by_name(spark):
    assert jobs.leading_country(_model(spark)) == "Alpha"


def test_host_city_is_the_editions_chosen_city(spark):
    m = _model(spark)
    assert jobs.host_city(m, 1992, "Winter") == "Alb"
    assert jobs.host_city(m, 1900, "Summer") is None
