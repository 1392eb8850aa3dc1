"""The import from CSV files: values arrive as written, in any split and order of files."""

from __future__ import annotations

import os

from podium.plans.csv_import import import_csv_files
from podium.plans.importing import load_model
from podium.schema import ENTRY_SCHEMA, LOOKUP_SCHEMA
from podium.sources.sinks import latest_version, read_table

HEADER = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal"
# Made-up deliveries: names with commas, quotes and the text NA, and two malformed lines.
ROWS = [
    '1,"Doe, ""Jo"" ",M,20,170,60.5,NA,AAA,2000 Summer,2000,Summer,City,Judo,Judo Men\'s Open,Gold',
    '2,"NA",F,NA,,NA,"NA",AAA,2000 Summer,2000,Summer,City,Judo,Judo Women\'s Open,NA',
    "3,short line",
    '4,Ann,F,old,170,60,Team,BBB,2000 Summer,2000,Summer,City,Judo,Judo Women\'s Open,NA',
    '5,Bea,F,20,170,60,Team,BBB,2000 Summer,2000,Summer,City,Judo,Judo Women\'s Open,NA\r',
]
LOOKUP = 'noc,region,notes\nAAA,"NA",\n"BBB","Beta, North",NA\nNA,Nowhere,"x"\n'


def _write(folder, *files):
    os.makedirs(folder)
    for k, rows in enumerate(files):
        with open(os.path.join(folder, f"{k}.csv"), "w", newline="") as f:
            f.write("\n".join([HEADER, *rows]) + "\n")


def test_values_survive_and_a_second_run_replaces(spark, scratch):
    with open(os.path.join(scratch, "codes.csv"), "w") as f:
        f.write(LOOKUP)
    _write(os.path.join(scratch, "one"), ROWS)
    _write(os.path.join(scratch, "two"), ROWS[3:], ROWS[:3])
    out, codes = os.path.join(scratch, "out"), os.path.join(scratch, "codes.csv")
    counts = [
        {r["table"]: r["n_rows"] for r in import_csv_files(spark, os.path.join(scratch, d), codes, out).collect()}
        for d in ("one", "two")
    ]
    assert counts[0] == counts[1] == {
        "staging": 3, "rejects": 2, "lookup": 3, "team": 3, "edition": 1, "athlete": 3, "contest": 2, "participation": 3,
    }
    staging = {r["id"]: r for r in read_table(spark, os.path.join(out, "staging"), ENTRY_SCHEMA).collect()}
    assert staging[1]["name"] == 'Doe, "Jo" ' and staging[1]["team"] is None
    assert staging[2]["name"] == "NA" and staging[2]["team"] == "NA" and staging[2]["height"] is None
    codes_read = {tuple(r) for r in read_table(spark, os.path.join(out, "lookup"), LOOKUP_SCHEMA).collect()}
    assert codes_read == {("AAA", "NA", ""), ("BBB", "Beta, North", ""), (None, "Nowhere", "x")}
    reasons = spark.read.parquet(latest_version(spark, os.path.join(out, "quarantine")))
    assert sorted(r["reason"] for r in reasons.collect()) == ["fields", "type"]
    model = load_model(spark, os.path.join(out, "model"))
    assert os.path.exists(os.path.join(model.location, "_audit/foreign_keys/_SUCCESS"))
