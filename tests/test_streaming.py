"""Streaming loads: files land, the job stops and restarts, nothing is lost or doubled."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from podium.schema import LINE_SCHEMA
from podium.sources.delivered import entry_line_rejects, load_entry_lines
from podium.streaming import entries

HEADER = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal"


def _line(i: int, year: int, medal: str = "NA") -> str:
    return f'{i},"Name {i}","M",20,170,60.5,"T","AAA","{year} Summer",{year},"Summer","C","Judo","Judo Men\'s X",{medal}'


def _file(name: str, landed: dt.datetime, texts: list[str], first_id: int) -> list[tuple]:
    lines = [HEADER, *texts]
    return [(first_id + n, name, n + 1, landed, t) for n, t in enumerate(lines)]


def _land(spark, landing: str, rows: list[tuple], seq: int) -> None:
    out = os.path.join(os.path.dirname(landing), f"tmp{seq}")
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(out)
    part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(out, part), os.path.join(landing, f"{seq:03d}.parquet"))


def _files():
    # Two made-up delivered files; "" and "1,2,3" are deliberately malformed lines.
    t0 = dt.datetime(2020, 1, 1)
    one = _file("a.csv", t0, [_line(1, 2000, '"Gold"'), _line(2, 2000), "", _line(1, 2000, '"Gold"')], 100)
    two = _file("b.csv", t0 + dt.timedelta(days=1), [_line(3, 1996, '"Silver"'), "1,2,3", _line(4, 1900, '"Gold"')], 200)
    return one, two


def _await(query):
    query.awaitTermination()
    assert query.exception() is None


def test_loader_survives_a_restart(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "t", "c"))
    one, two = _files()
    _land(spark, landing, one, 1)
    _await(entries.start_entry_loader(spark, landing, table, checkpoint))
    _await(entries.start_entry_loader(spark, landing, table, checkpoint))
    _land(spark, landing, two, 2)
    _await(entries.start_entry_loader(spark, landing, table, checkpoint))
    everything = spark.createDataFrame(one + two, LINE_SCHEMA)
    got = sorted(tuple(r) for r in entries.loaded_entries(spark, table).collect())
    want = sorted(tuple(r) for r in load_entry_lines(everything).collect())
    assert got == want and len(got) == 5
    rejected = sorted(tuple(r) for r in entries.quarantined_lines(spark, table).collect())
    assert rejected == sorted(tuple(r) for r in entry_line_rejects(everything).collect())
    assert len(rejected) == 2


def test_medal_table_counts_each_line_once(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "t", "c"))
    one, two = _files()
    codes = spark.createDataFrame([("AAA", "Alpha"), ("AAA", "Alfa"), ("AAA", "Alfa")], "noc string, region string").withColumn(
        "notes", F.lit("")
    )
    _land(spark, landing, one, 1)
    _await(entries.start_medal_table(spark, landing, codes, table, checkpoint))
    _land(spark, landing, two, 2)
    _await(entries.start_medal_table(spark, landing, codes, table, checkpoint))
    got = sorted(tuple(r) for r in entries.medal_table(spark, table).collect())
    # Two golds of the repeated line and one silver; the 1900 row is purged;
    # the code is listed under two regions and counts under each, once.
    assert got == [("Alfa", 3), ("Alpha", 3)]


def test_athletes_follow_their_earliest_row(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "t", "c"))
    t0 = dt.datetime(2020, 1, 1)
    early = _line(1, 1996).replace("170", "165")
    # Made-up deliveries: the earlier edition of athlete 1 lands last, after a repeat.
    files = [[_line(1, 2000), _line(2, 2000)], [_line(1, 2000), _line(3, 1900)], [early, "1,2,3"]]
    for k, texts in enumerate(files):
        _land(spark, landing, _file(f"{k}.csv", t0 + dt.timedelta(days=k), texts, 100 * k), k)
        _await(entries.start_athlete_table(spark, landing, table, checkpoint))
    got = {r["athlete_id"]: r["height"] for r in entries.athlete_table(spark, table).collect()}
    assert got == {1: 165, 2: 170}
