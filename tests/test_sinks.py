"""Versioned tables: replacing writes a new version, readers take the newest
complete one, and nothing is removed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from podium.sources.sinks import append_rows, export_query_csv, read_csv_export, read_table, replace_table, version_paths, write_parquet

SCHEMA = "k int, v string"


def test_replace_keeps_old_versions_and_reads_the_newest(spark, scratch):
    path = os.path.join(scratch, "t")
    first = replace_table(spark.createDataFrame([(1, "a")], SCHEMA), path)
    second = replace_table(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA), path)
    assert version_paths(spark, path) == [first, second]
    assert sorted(tuple(r) for r in read_table(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()) == [
        (2, "b"),
        (3, "c"),
    ]
    assert spark.read.parquet(first).count() == 1


def test_unfinished_version_is_ignored(spark, scratch):
    path = os.path.join(scratch, "t")
    done = replace_table(spark.createDataFrame([(1, "a")], SCHEMA), path)
    # A later version folder whose write never committed (no success marker).
    os.makedirs(os.path.join(path, "v=99999999999999999999-unfinished"))
    assert version_paths(spark, path) == [done]


def test_append_goes_into_the_newest_version(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.createDataFrame([(1, "a")], SCHEMA), path)
    append_rows(spark.createDataFrame([(2, "b")], SCHEMA), path)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert sorted(r["k"] for r in read_table(spark, path, schema).collect()) == [1, 2]


def test_a_single_column_keeps_its_nulls_in_csv(spark, scratch):
    for k, kind in enumerate(("string", "double")):
        values = [None, "", "NA", None] if kind == "string" else [None, 1.5]
        df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
        export_query_csv(df, os.path.join(scratch, str(k)))
        got = [r["v"] for r in read_csv_export(spark, os.path.join(scratch, str(k)), df.schema).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, values))


def test_rows_go_into_their_folders_without_a_shuffle(spark, scratch):
    path = os.path.join(scratch, "t")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    rows = spark.range(0, 400, 1, 4).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("year"))
    write_parquet(rows.withColumn("task", F.spark_partition_id()), path, ("year",))
    stored = spark.read.parquet(path)
    assert sorted((r["id"], r["year"]) for r in stored.collect()) == [(k, k % 3 or None) for k in range(400)]
    files = stored.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks")).collect()
    assert [r["tasks"] for r in files] == [1] * 12
    assert spark.conf.get(setting, None) == before


def test_stored_tables_are_smaller_than_with_the_default_codec(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).select(F.concat(F.lit("Name "), F.hash("id").cast("string")).alias("name"))
    write_parquet(rows, os.path.join(scratch, "stored"))
    rows.write.parquet(os.path.join(scratch, "default"))
    size = lambda name: sum(e.stat().st_size for e in os.scandir(os.path.join(scratch, name)))
    assert size("stored") < 0.9 * size("default")
