"""Parsing delivered CSV lines into typed rows, and setting bad lines aside."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from podium.schema import LINE_SCHEMA
from podium.sources.delivered import entry_line_rejects, load_entry_lines

# Made-up delivery lines for the tests; some are deliberately malformed below.
HEADER = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal"
GOOD = '1,"Al ""Bo"" Cy, II","M",24,180,63.5,"Team A","AAA","2000 Summer",2000,"Summer","City","Judo","Judo Men\'s X","Gold"'


def _lines(spark, *texts):
    now = dt.datetime(2020, 1, 1)
    rows = [(1000, "f.csv", 1, now, HEADER)] + [(i, "f.csv", i + 1, now, t) for i, t in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_well_formed_line_with_quotes(spark):
    (row,) = load_entry_lines(_lines(spark, GOOD)).collect()
    assert row["name"] == 'Al "Bo" Cy, II'
    assert row["weight"] == Decimal("63.50")
    assert row["medal"] == "Gold"


def test_null_tokens_and_quoted_text(spark):
    line = '2,NA,"NA",,,NA,"","AAA","g",NA,"Summer","C","S","E",NA\r'
    (row,) = load_entry_lines(_lines(spark, line)).collect()
    assert row["name"] is None
    assert row["sex"] == "NA"
    assert row["age"] is None and row["height"] is None and row["weight"] is None
    assert row["team"] == ""
    assert row["year"] is None and row["medal"] is None


def test_quoted_id_and_rounding(spark):
    line = GOOD.replace("1,", '"17",', 1).replace("63.5", "63.555")
    (row,) = load_entry_lines(_lines(spark, line)).collect()
    assert row["id"] == 17
    assert row["weight"] == Decimal("63.56")


def test_rejects_and_reasons(spark):
    bad = {
        "": "empty",
        "\r": "empty",
        GOOD.rsplit(",", 6)[0]: "fields",
        GOOD + ",extra": "fields",
        GOOD.replace(",24,", ",24y,"): "type",
        GOOD.replace("63.5", "1000.5"): "type",
        GOOD.replace("63.5", "999.995"): "type",
        GOOD.replace(",24,", ',"NA",'): "type",
        GOOD.replace('"Team A"', 'Te"am'): "fields",
        GOOD.replace('"Team A"', '"Team A'): "fields",
    }
    lines = _lines(spark, GOOD, *bad)
    rejects = {r["line_no"]: r["reason"] for r in entry_line_rejects(lines).collect()}
    expected = {i + 3: reason for i, reason in enumerate(bad.values())}
    assert rejects == expected
    assert load_entry_lines(lines).count() == 1


def test_header_lines_are_never_rejected(spark):
    lines = _lines(spark)
    assert entry_line_rejects(lines).count() == 0
    assert load_entry_lines(lines).count() == 0


def test_every_data_line_is_loaded_or_rejected(spark, sf001):
    from podium.sources.tables import read_entry_lines

    lines = read_entry_lines(spark, sf001)
    data = lines.where("line_no > 1").count()
    assert load_entry_lines(lines).count() + entry_line_rejects(lines).count() == data
