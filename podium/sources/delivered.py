"""Delivered CSV lines to typed staging rows, with malformed lines set aside.

A delivery is a set of CSV files; each file's first line is its header. The
lines are parsed with column expressions (see :mod:`podium.functions.csv_fields`),
so the load is one narrow pass: no shuffle, no Python, any number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.csv_fields import parse_lines
from podium.schema import ENTRY_COLUMNS, ENTRY_SCHEMA
from podium.session import run_together
from podium.sources.sinks import read_table, replace_table

REJECT_COLUMNS = ("line_id", "file", "line_no", "reason")


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (headers skipped) with their parse: the line's own columns,
    the 15 typed entry columns and ``reason`` (NULL when well formed)."""
    data = lines.where(F.col("line_no") > 1).select("line_id", "file", "line_no", "landed_at", "text")
    return parse_lines(data, "text", ENTRY_SCHEMA).drop("text")


def well_formed_rows(parsed: DataFrame) -> DataFrame:
    """Typed staging rows of the well-formed lines of a parse."""
    return parsed.where(F.col("reason").isNull()).select(*ENTRY_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines of a parse, with the reason they were set aside."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def load_entry_lines(lines: DataFrame) -> DataFrame:
    """Typed staging rows of every well-formed delivered data line, repeats kept."""
    return well_formed_rows(parse_data_lines(lines))


def entry_line_rejects(lines: DataFrame) -> DataFrame:
    """Delivered data lines that the load sets aside, with the reason."""
    return rejected_lines(parse_data_lines(lines))


def store_entry_lines(lines: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Load delivered lines into a new version of the typed staging table at
    ``staging_path`` and set malformed lines aside, with their line id and
    reason, in a new version of the quarantine at ``quarantine_path``. The two
    writes run together; each parses the lines in one narrow pass. Returns the
    stored staging rows."""
    spark = lines.sparkSession
    parsed = parse_data_lines(lines)
    run_together(
        [
            lambda: replace_table(well_formed_rows(parsed), staging_path),
            lambda: replace_table(rejected_lines(parsed), quarantine_path),
        ]
    )
    return read_table(spark, staging_path, ENTRY_SCHEMA)


# Equivalent SQL (DuckDB) for the load and the rejects, over entry_lines.
_FIELD_RE = r'"(?:[^"]|"")*"|[^",]*'
_INT_RE = r"^\s*[+-]?[0-9]+\s*$"
_DEC_RE = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$"
_TYPES = {"id": "BIGINT", "age": "INTEGER", "height": "INTEGER", "year": "INTEGER", "weight": "DECIMAL(5,2)"}


def _text_sql(i: int) -> str:
    f = f"fields[{i + 1}]"
    return (
        f"CASE WHEN starts_with({f}, '\"') THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') "
        f"WHEN {f} = 'NA' OR {f} = '' THEN NULL ELSE {f} END"
    )


def _typed_sql(name: str, i: int) -> str:
    t = f"t{i}"
    if name not in _TYPES:
        return t
    pattern = _DEC_RE if name == "weight" else _INT_RE
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST(trim({t}) AS {_TYPES[name]}) END"


PARSED_LINES_SQL = f"""
WITH data AS (
    SELECT line_id, file, line_no,
        CASE WHEN ends_with(text, chr(13)) THEN left(text, length(text) - 1) ELSE text END AS line
    FROM entry_lines WHERE line_no > 1
),
split AS (
    SELECT *, regexp_extract_all(',' || line, ',({_FIELD_RE})', 1) AS fields,
        regexp_full_match(line, '(?:{_FIELD_RE})(?:,(?:{_FIELD_RE}))*') AS parses
    FROM data
),
texts AS (
    SELECT line_id, file, line_no, line, parses AND len(fields) = 15 AS shape_ok,
        {", ".join(f"{_text_sql(i)} AS t{i}" for i in range(15))}
    FROM split
),
typed AS (
    SELECT *, {", ".join(f"{_typed_sql(n, i)} AS v_{n}" for i, n in enumerate(ENTRY_COLUMNS))}
    FROM texts
)
SELECT line_id, file, line_no,
    {", ".join(f"v_{n} AS {n}" for n in ENTRY_COLUMNS)},
    CASE WHEN line = '' THEN 'empty'
         WHEN NOT shape_ok THEN 'fields'
         WHEN {" OR ".join(f"(t{i} IS NOT NULL AND v_{n} IS NULL)" for i, n in enumerate(ENTRY_COLUMNS) if n in _TYPES)}
         THEN 'type' END AS reason
FROM typed
"""
LOAD_ENTRY_LINES_SQL = f"SELECT {', '.join(ENTRY_COLUMNS)} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"
ENTRY_LINE_REJECTS_SQL = f"SELECT line_id, file, line_no, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"
