"""Reading delivered CSV files from storage: exact line numbers across file
splits, the same rows as the raw-lines table, and the lookup file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from podium.sources.csv_files import load_entries_csv, load_lookup_csv, read_raw_lines
from podium.sources.delivered import load_entry_lines
from podium.sources.tables import read_entry_lines


def _write_files(spark, sf_dir, folder):
    rows = read_entry_lines(spark, sf_dir).orderBy("file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r["text"])
    os.makedirs(folder)
    for name, texts in by_file.items():
        with open(os.path.join(folder, os.path.basename(name)), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(texts) + "\n")
    return rows


def test_line_numbers_survive_small_splits(spark, sf0001, scratch):
    folder = os.path.join(scratch, "files")
    rows = _write_files(spark, sf0001, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_raw_lines(spark, folder).select(
            F.element_at(F.split("file", "/"), -1).alias("f"), "line_no", "text"
        ).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((os.path.basename(r["file"]), r["line_no"], r["text"]) for r in rows)
    assert sorted(tuple(r) for r in got) == want


def test_files_load_like_the_lines_table(spark, sf0001, scratch):
    folder = os.path.join(scratch, "files")
    _write_files(spark, sf0001, folder)
    got = sorted(tuple(r) for r in load_entries_csv(spark, folder).collect())
    want = sorted(tuple(r) for r in load_entry_lines(read_entry_lines(spark, sf0001)).collect())
    assert got == want


def test_lookup_file_with_crlf_quotes_and_na(spark, scratch):
    path = os.path.join(scratch, "codes.csv")
    # Made-up codes in the layout of the delivered lookup file.
    with open(path, "w", newline="") as f:
        f.write('NOC,region,notes\r\nAAA,Alpha,\r\nBBB,"Beta, North",Old name\r\nCCC,NA,Stateless')
    got = sorted(tuple(r) for r in load_lookup_csv(spark, path).collect())
    assert got == [("AAA", "Alpha", ""), ("BBB", "Beta, North", "Old name"), ("CCC", None, "Stateless")]


def test_raw_file_profiles(spark, sf0001, scratch):
    from podium.plans.lines import file_profile, non_ascii_lines
    from podium.sources.csv_files import raw_encoding_check, raw_file_profile, raw_line_matches

    folder = os.path.join(scratch, "files")
    rows = _write_files(spark, sf0001, folder)
    lines = read_entry_lines(spark, sf0001)
    got = sorted((os.path.basename(r["file"]), r["n_lines"], r["header"], r["n_columns"]) for r in raw_file_profile(spark, folder).collect())
    want = sorted((os.path.basename(r["file"]), r["n_lines"], r["header"], r["n_columns"]) for r in file_profile(lines).collect())
    assert got == want
    assert raw_line_matches(spark, folder, "Jaka").collect()[0]["n_lines"] == sum("Jaka" in r["text"] for r in rows)
    ascii_got = sorted((os.path.basename(r["file"]), r["n_non_ascii"]) for r in raw_encoding_check(spark, folder).collect())
    ascii_want = sorted((os.path.basename(r["file"]), r["n_non_ascii"]) for r in non_ascii_lines(lines).collect())
    assert ascii_got == ascii_want
