"""Balanced label propagation: documents move to the shards of their copies while shard sizes stay even.

Documents with equal texts are linked. Every document starts in a shard drawn
from its row number. In each round, linked documents move to the shard that
holds most of their copies, if possible one with room for all of them; then
each shard above its quota hands the surplus on to shards with room, the
smallest groups staying first. Rounds go on while fewer links are cut.
Documents without a copy take the places left over.

Copies have the same neighbours, so a round handles counts per text and shard
instead of single documents: a text that fills a third of the table is 40 rows.
After any round, fewer cuts are left than there are shards, because each shard
cuts at most the text at the end of its quota or of its room.

Shard sizes differ by one document at most.

Defined results: a null text has no bytes and is linked with empty texts;
repeated rows and rows without ``doc_id`` are placed like any other; an empty
table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import gapless_rank, numbered, stored

SHARDS = 40
# Bytes that a document takes besides its text.
OVERHEAD = 16
# A text is large if it has one in so many of all documents; there are fewer large texts than this.
LARGE = 1000


def longs(values: list[int]) -> Column:
    """One number per shard."""
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def totals(df: DataFrame, n: str, shards: int) -> list[int]:
    """Sum of ``n`` in each shard."""
    found = dict(df.groupBy("shard").agg(F.sum(n)).collect())
    return [found.get(k, 0) for k in range(shards)]


def gathered(places: DataFrame, room: list[int]) -> DataFrame:
    """One row per text with the shard that attracts it: one with room for all its copies if there is any, then the one with most of them."""
    fits = F.get(longs(room), "shard") >= F.col("members") - F.col("n")
    best = F.max(F.struct(fits.alias("fits"), "n", F.xxhash64("group", "shard").alias("draw"), "shard"))
    return places.groupBy("group", "members").agg(best["shard"].alias("shard"))


def evened(homes: DataFrame, quotas: list[int]) -> DataFrame:
    """Hand on what exceeds the quotas; ``n`` documents of each text are then in ``shard``.

    The surplus of all full shards forms one line, which fills the rooms of the others in turn.
    """
    loads = totals(homes, "members", len(quotas))
    surplus = [max(0, load - quota) for load, quota in zip(loads, quotas)]
    ends = list(accumulate(max(0, quota - load) for load, quota in zip(loads, quotas)))
    full = F.get(longs(surplus), "shard") > 0
    smaller = Window.partitionBy("shard").orderBy("members").rowsBetween(Window.unboundedPreceding, -1)
    sizes = homes.filter(full).groupBy("shard", "members").agg(F.sum("members").alias("n")).select("shard", "members", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
    start, quota = F.col("before") + F.col("place") * F.col("members"), F.get(longs(quotas), "shard")
    line = (
        gapless_rank(homes.filter(full), ["shard", "members"], "row", "place").join(sizes, ["shard", "members"])
        .withColumn("stay", F.greatest(F.lit(0), F.least("members", quota - start)))
        .withColumn("from", F.get(longs([0, *accumulate(surplus)]), "shard") + start + F.col("stay") - quota)
        .withColumn("to", F.col("from") + F.col("members") - F.col("stay"))
    )
    landed = [F.struct(F.lit(k).alias("shard"), (F.least("to", F.lit(b)) - F.greatest("from", F.lit(a))).alias("n")) for k, (a, b) in enumerate(zip([0, *ends], ends))]
    moved = line.select("group", "members", F.inline(F.array(F.struct("shard", F.col("stay").alias("n")), *landed))).filter("n > 0")
    return homes.filter(~full).select("group", "members", "shard", F.col("members").alias("n")).union(moved)


def propagated(places: DataFrame, quotas: list[int]) -> DataFrame:
    """Move documents until no round leaves fewer cuts than the one before."""
    cuts = None
    while cuts != 0:
        room = [quota - load for quota, load in zip(quotas, totals(places, "n", len(quotas)))]
        homes = numbered(gathered(places, room), "homes")
        moved = stored(evened(homes, quotas), "places")
        left = moved.count() - homes.count()
        if cuts is not None and left >= cuts:
            break
        places, cuts = moved, left
    return places


def assigned(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in the shard."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    base = numbered(
        docs.select("doc_id", (F.length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group")),
        "documents",
    )
    n = base.count()
    quotas = [n // shards + (k < n % shards) for k in range(shards)]
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    held = base.groupBy("group", start).agg(F.count(F.lit(1)).alias("n")).withColumn("members", F.sum("n").over(Window.partitionBy("group")))
    places = propagated(stored(held.filter("members > 1").select("group", "members", "shard", "n"), "places"), quotas)

    # Copies of large and of cut texts are told apart by their place among all copies; these texts are few.
    end = F.sum("n").over(Window.partitionBy("group").orderBy("shard"))
    runs = places.withColumn("end", end).groupBy("group", "members").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("runs"))
    special = (F.size("runs") > 1) | (F.col("members") * LARGE > n)
    large = F.broadcast(stored(runs.filter(special).select("group", "runs"), "large"))
    run = F.size(F.filter("runs", lambda r: r["end"] <= F.col("place")))
    columns = ["doc_id", "size", "text_crc32", "row", "shard"]
    spread = gapless_rank(base.join(large, "group"), ["group"], "row", "place").withColumn("shard", F.get("runs.shard", run))

    small = runs.filter(~special).select("group", F.get("runs.shard", F.lit(0)).alias("shard"))
    rest = stored(base.join(large, "group", "left_anti").join(small, "group", "left").select(columns), "rest")
    ends = list(accumulate(quota - load for quota, load in zip(quotas, totals(places, "n", shards))))
    single = gapless_rank(rest.filter("shard IS NULL"), [], "row", "place").withColumn("shard", F.size(F.filter(longs(ends), lambda e: e <= F.col("place"))))
    placed = stored(spread.select(columns).union(rest.filter("shard IS NOT NULL")).union(single.select(columns)), "placed")
    return gapless_rank(placed, ["shard"], "row", "slot").drop("row")
