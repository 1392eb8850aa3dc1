"""Exact deduplication by naming blocks.

A normalised text is cut into blocks of fixed size. All different blocks are
sorted and numbered, which gives each an integer name. Neighbouring names are
then paired and the different pairs are numbered in the same way, until one
name is left for each document. Two documents end at the same name after the
same number of steps exactly when their texts are equal. Blocks are sorted by
their SHA-256, so texts never leave the scan.

Texts are equal when they agree after every run of white space became one
blank. Defined results: a null text counts as empty; repeated rows are copies
of each other, and one row stays; a null ``doc_id`` sorts after all others; an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import BLANKS, numbered, row_numbers, stored

BLOCK_CHARACTERS = 4096


def one_blank(text: Column) -> Column:
    """``text`` (null: empty) with each run of white space as one blank."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], F.coalesce(text, F.lit("")))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def named(rows: DataFrame, keys: list[str], step: str) -> DataFrame:
    """``rows`` with the integer ``name`` that sorting gives to each different ``keys``."""
    names = numbered(rows.select(*keys).distinct().orderBy(*keys), f"{step}-names", "name")
    return rows.join(names, keys).drop(*keys)


def identities(blocks: DataFrame) -> DataFrame:
    """``row`` with ``level`` and ``name``, equal for two rows exactly when their ``blocks`` are.

    ``blocks`` has ``row``, ``n`` (its number of blocks), ``place`` and ``block``.
    """
    most = blocks.agg(F.max("n")).first()[0] or 1
    level, finished = 0, []
    names = stored(named(blocks, ["block"], "blocks"), "blocks-0")
    while True:
        finished.append(names.filter("n = 1").select("row", F.lit(level).alias("level"), "name"))
        if most == 1:
            return reduce(DataFrame.unionByName, finished)
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = (
            names.filter("n > 1").groupBy("row", F.floor(F.col("place") / 2).alias("place"))
            .agg(F.ceil(F.max("n") / 2).alias("n"), side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        )
        level, most = level + 1, -(-most // 2)
        names = stored(named(stored(pairs, f"pairs-{level}"), ["left", "right"], f"pairs-{level}"), f"blocks-{level}")


def grouped(docs: DataFrame) -> DataFrame:
    """``row`` (a column of ``docs``), ``doc_id``, ``text_sha256``, ``first``, the row of the same text that stays, and ``group_size``."""
    text = docs.select("row", "doc_id", one_blank(F.col("text")).alias("text"))
    digests = F.transform(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0)), lambda b: F.unhex(F.sha2(b.cast("binary"), 256))
    )
    base = stored(
        text.select(
            "row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.when(F.col("text") == "", F.array(F.lit(b""))).otherwise(digests).alias("blocks"),
        ),
        "texts",
    )
    found = identities(base.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block")))
    members = base.select("row", "doc_id", "text_sha256").join(found, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = members.groupBy("level", "name").agg(first, F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["level", "name"]).select("row", "doc_id", "text_sha256", "first", "group_size")


def copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return grouped(rows).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns.

    Rows are told apart by number, so neither repeated nor missing ids matter.
    """
    rows = row_numbers(docs, "documents")
    lost = stored(grouped(rows.select("document.doc_id", "document.text", "row")).filter("row <> first.row").select("row"), "copies")
    return rows.join(lost, "row", "left_anti").select("document.*")
