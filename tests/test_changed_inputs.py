"""Results follow their inputs: changed tables and files that land late."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from podium import jobs
from podium.plans.importing import load_model, import_model
from podium.plans.refresh import refresh_model
from podium.schema import LINE_SCHEMA
from podium.streaming.entries import delivered_lines
from tests.frames import entries, lookup


def test_an_appended_row_is_counted_in_the_same_session(spark, sf0001, scratch):
    for table in ("entry_rows", "noc_codes"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    total = lambda: jobs.entries_by_country(spark, scratch).agg(F.sum("n_entries")).first()[0]
    before = total()
    loaded = jobs.stored_model(spark, scratch).participation.join(jobs.stored_model(spark, scratch).team.filter("country is not null"), ["noc", "team"])
    team = loaded.select("noc", "team").first()
    source = spark.read.parquet(f"{scratch}/entry_rows.parquet")
    row = source.filter((F.col("noc") == team.noc) & (F.col("team") == team.team) & (F.col("year") >= 1920)).limit(1)
    spark.createDataFrame(row.collect(), source.schema).write.mode("append").parquet(f"{scratch}/entry_rows.parquet")
    assert total() > before


def test_a_refresh_counts_rows_added_to_the_loaded_entries(spark, sf0001, scratch):
    for table in ("entry_rows", "entry_lines", "noc_codes"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    before = dict(jobs.incremental_model_refresh(spark, scratch).collect())
    source = spark.read.parquet(f"{scratch}/entry_rows.parquet")
    row = source.filter("year >= 1920 and event like '% Men''s %'").limit(1).collect()
    spark.createDataFrame(row, source.schema).withColumn("id", F.lit(-1).cast("long")).write.mode("append").parquet(f"{scratch}/entry_rows.parquet")
    after = dict(jobs.incremental_model_refresh(spark, scratch).collect())
    assert after["athlete"] == before["athlete"] + 1 and after["participation"] > before["participation"]


def test_a_refresh_compares_loaded_rows_that_have_no_files(spark, scratch):
    lines, codes = spark.createDataFrame([], LINE_SCHEMA), lookup(spark, ("AAA", "A", ""))
    refresh_model(entries(spark, {"id": 1}), lines, codes, scratch)
    counts = dict(refresh_model(entries(spark, {"id": 1}, {"id": 2}), lines, codes, scratch).collect())
    assert counts["athlete"] == 2


def test_an_empty_season_survives_storing(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/entry_rows.parquet").withColumn("season", F.lit(""))
    import_model(rows, spark.read.parquet(f"{sf0001}/noc_codes.parquet"), scratch, audit=False)
    stored = load_model(spark, scratch)
    assert [r.season for r in stored.participation.select("season").distinct().collect()] == [""]


def test_files_older_than_the_newest_are_read_after_a_restart(spark, scratch):
    landing, out, state = (os.path.join(scratch, d) for d in ("landing", "out", "state"))
    one = spark.createDataFrame([], LINE_SCHEMA).schema

    def land(age_days):
        values = {"string": "x", "bigint": 1, "int": 1}
        row = [values.get(f.dataType.simpleString()) for f in one]
        spark.createDataFrame([row], one).coalesce(1).write.mode("append").parquet(landing)
        stamp = time.time() - age_days * 86400
        for name in os.listdir(landing):
            if name.endswith(".parquet") and name not in landed:
                os.utime(os.path.join(landing, name), (stamp, stamp))
                landed.add(name)

    def load():
        query = delivered_lines(spark, landing).writeStream.format("parquet").option("checkpointLocation", state).trigger(availableNow=True).start(out)
        query.awaitTermination()
        return spark.read.parquet(out).count()

    landed = set()
    land(0)
    assert load() == 1
    land(30)
    assert load() == 2
