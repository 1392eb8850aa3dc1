"""Streaming loads of delivered CSV files, with Structured Streaming.

Delivered files land in a folder as Parquet files of raw lines (the schema of
:data:`podium.schema.LINE_SCHEMA`). The file source picks new files up in
order of modification time, which is their landing order.

All jobs are restartable: progress lives in the checkpoint folder, the loader
writes through Spark's exactly-once file sink, the medal table stores each
batch's full result as a new table version, and the athlete table keeps every
choice made so far, of which readers take the first. So a batch that is run
again after a failure leaves the same result. Nothing is deleted.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from podium.operators.rows import bounded_broadcast, first_row_per_key
from podium.plans.importing import ATHLETE_FIRST_SCHEMA, athlete_first_rows
from podium.plans.model import ATHLETE_ORDER, purge_entries
from podium.schema import ATHLETE_SCHEMA, DELIVERY_SCHEMA, LINE_SCHEMA
from podium.sources.delivered import parse_data_lines, rejected_lines, well_formed_rows
from podium.sources.sinks import append_rows, read_table, replace_table

# Longer than any delivery: Spark skips files older than this without a message.
MAX_FILE_AGE = "36500d"
MEDAL_TABLE_SCHEMA = StructType([StructField("country", StringType()), StructField("n_medals", LongType())])


def delivered_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of raw delivered lines, oldest landed file first.

    A file counts as new however old it is: one that lands late is never skipped.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def start_entry_loader(
    spark: SparkSession,
    landing_dir: str,
    deliveries_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse landed lines into typed staging rows as files land.

    Every landed line is parsed once and appended, with its parse outcome, to
    ``deliveries_dir`` through Spark's file sink: loaded rows and quarantined
    lines side by side, told apart by ``reason`` (see :func:`loaded_entries`
    and :func:`quarantined_lines`). The sink commits each batch's files in its
    own log and readers see committed files only, so a batch retried after a
    failure is neither lost nor counted twice.
    """
    parsed = parse_data_lines(delivered_lines(spark, landing_dir, files_per_batch))
    writer = (
        parsed.select(*DELIVERY_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", deliveries_dir)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("entry_loader")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _deliveries(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(deliveries_dir)


def loaded_entries(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Staging rows loaded so far by :func:`start_entry_loader`."""
    return well_formed_rows(_deliveries(spark, deliveries_dir))


def quarantined_lines(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Malformed lines set aside so far by :func:`start_entry_loader`."""
    return rejected_lines(_deliveries(spark, deliveries_dir))


@contextmanager
def _state_partitions(spark: SparkSession, n: int):
    """Start a stateful query with ``n`` state partitions. The number is kept in
    the checkpoint, so restarts reuse it whatever the session setting."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_medal_table(
    spark: SparkSession,
    landing_dir: str,
    lookup: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    lookup_rows: int | None = None,
    available_now: bool = True,
    state_partitions: int = 2,
) -> StreamingQuery:
    """Keep a medal count per country up to date as files land.

    Landed lines are parsed, purged, and joined to the fixed code lookup (a
    code absent from it counts under a NULL country; a code listed under two
    regions counts under each). The running counts live in the streaming state
    store; after every batch the whole table, one row per country, is stored
    as a new version of the table at ``table_dir`` (a retried batch stores the
    same table again). Each batch is aggregated before it reaches the state, so the
    state holds one row per country and a few partitions suffice at any input
    size (``state_partitions``).
    """
    rows = purge_entries(well_formed_rows(parse_data_lines(delivered_lines(spark, landing_dir, files_per_batch))))
    medals = rows.where(F.col("medal").isNotNull()).select("noc")
    # A lookup row that stands twice must not count a medal twice.
    codes = bounded_broadcast(lookup.select("noc", F.col("region").alias("country")).distinct(), lookup_rows)
    counts = medals.join(codes, "noc", "left").groupBy("country").agg(F.count(F.lit(1)).alias("n_medals"))

    def write_table(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_table)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("medal_table")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_partitions(spark, state_partitions):
        return writer.start()


def medal_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest medal table written by :func:`start_medal_table`."""
    table = read_table(spark, table_dir, MEDAL_TABLE_SCHEMA)
    return table.orderBy(F.desc("n_medals"), F.asc_nulls_last("country"))


def start_athlete_table(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep every athlete's chosen source row up to date as files land.

    The state store holds one row per athlete: the first of all rows seen, in
    the order that :func:`podium.plans.model.build_athlete` uses, so a late line
    of an earlier edition replaces what was chosen before. Each batch appends
    the athletes it touched to ``table_dir``; :func:`athlete_table` reads it.
    ``state_partitions`` spreads the state over that many tasks for good; the
    session's number of shuffle partitions is taken unless it is given.
    """
    rows = purge_entries(well_formed_rows(parse_data_lines(delivered_lines(spark, landing_dir, files_per_batch))))
    first = athlete_first_rows(rows)

    def append_choices(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, table_dir)

    writer = (
        first.writeStream.outputMode("update")
        .foreachBatch(append_choices)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("athlete_table")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_partitions(spark, state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return writer.start()


def athlete_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The athlete dimension as of the last batch of :func:`start_athlete_table`.

    An athlete's choice only ever moves forward in the order, so the first of
    all appended choices is the latest, also where a batch was appended twice.
    """
    choices = spark.read.schema(ATHLETE_FIRST_SCHEMA).parquet(table_dir)
    first = first_row_per_key(choices, ["athlete_id"], ATHLETE_ORDER, ATHLETE_ORDER)
    return first.select(*ATHLETE_SCHEMA.fieldNames())
