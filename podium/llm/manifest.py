"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, hashed over its length-prefixed columns. Leaves of one
language are hashed pairwise, level by level, until one node is left; these
subroots, ordered by language, are hashed in the same way to the root. A row's
proof holds the siblings on its way up, so anyone can check the row against the
root without the other rows.

Each level is a window over rows in leaf order: a node sits on the row of its
first leaf, its sibling a fixed number of rows before or after, and the first
child hashes the parent. As pairs never cross blocks of a power of two, windows
span one block, however many rows a language has, and the blocks' top nodes are
the leaves of the next round.

Defined results: a null column is hashed as ``-``; a null language is a group of
its own, before all others; rows without ``doc_id`` come first and rows with the
same one are ordered by their leaf; an only leaf is its own subroot; an empty
table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import gapless_rank, numbered, stored
from podium.operators.rows import bounded_broadcast

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that one round of windows climbs; a window holds 2 to this power rows.
LEVELS = 10


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(values: dict[str, Column]) -> Column:
    """The digest of a row: each value as its number of bytes, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def halved(n: Column, times: int) -> Column:
    """The number of nodes ``times`` levels above ``n`` leaves."""
    return F.shiftright(n - 1, times) + 1


def climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, place, n, node) with ``path``, the siblings on the next ``LEVELS`` levels, and ``top``,
    which the first row of each block holds: the node above the block."""
    rows = Window.partitionBy("group", "_block").orderBy("place")
    # Dealt by block, whatever dealt the rows before: a group can be far too large for one task.
    dealt = nodes.withColumn("_block", F.shiftright("place", LEVELS)).repartition("group", "_block")
    df = dealt.withColumn("node_0", F.col("node"))
    for level in range(LEVELS):
        node, apart = F.col(f"node_{level}"), 1 << level
        starts = lambda width: F.col("place") % width == 0
        second = F.shiftright("place", level) % 2 == 1
        # A group's last node may be without a sibling; it is still hashed while others remain.
        climbs = halved(F.col("n"), level) > 1
        df = df.withColumn("_before", F.when(second, F.lag(node, apart).over(rows))).withColumn("_after", F.when(~second, F.lead(node, apart).over(rows)))
        before, after = (F.coalesce(c, F.lit("")) for c in ("_before", "_after"))
        df = df.withColumn(f"side_{level}", F.when(climbs & starts(apart), F.struct(before.alias("before"), after.alias("after"))))
        df = df.withColumn(f"node_{level + 1}", F.when(starts(2 * apart), F.when(climbs, digest(node, after)).otherwise(node)))
    # The last sibling noted at or before a row is that of the row's own ancestor.
    above = [F.last(f"side_{level}", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0)) for level in range(LEVELS)]
    return df.select(*nodes.columns, F.array_compact(F.array(*above)).alias("path"), F.col(f"node_{LEVELS}").alias("top"))


def hashed_up(nodes: DataFrame) -> DataFrame:
    """``group``, ``place``, ``path`` and ``root`` of every row of ``nodes`` (group, place, node), whose places count from 0 in each group."""
    sizes = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    most, groups = sizes.agg(F.coalesce(F.max("n"), F.lit(1)), F.count(F.lit(1))).first()
    sized = nodes.join(bounded_broadcast(sizes, groups), "group").select("group", "place", "n", "node")
    rounds = [stored(climb(sized), "manifest-0")]
    while most > 1 << LEVELS:
        most = (most - 1 >> LEVELS) + 1
        tops = rounds[-1].filter("top is not null").select(
            "group", F.shiftright("place", LEVELS).alias("place"), halved(F.col("n"), LEVELS).alias("n"), F.col("top").alias("node")
        )
        rounds.append(stored(climb(tops), f"manifest-{len(rounds)}"))
    roots = rounds[-1].filter("place = 0").select("group", F.col("top").alias("root"))

    def below(upper: DataFrame, rows: DataFrame) -> DataFrame:
        rest = upper.select("group", F.col("place").alias("_block"), F.col("path").alias("_rest"))
        return rows.withColumn("_block", F.shiftright("place", LEVELS)).join(rest, ["group", "_block"]).withColumn("path", F.concat("path", "_rest"))

    return reduce(below, reversed(rounds)).join(bounded_broadcast(roots, groups), "group").select("group", "place", "path", "root")


def in_order(df: DataFrame, group: Column, order: list[str], step: str) -> DataFrame:
    """``df`` with ``group`` and ``place``, counted from 0 in each group in the given order."""
    named = df.withColumn("group", group)
    return gapless_rank(numbered(named.orderBy("group", *order), step), ["group"], "row", "place").drop("row")


def manifest(docs: DataFrame, delivered: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and ``folded_root`` of every row.

    ``path`` lists the siblings from the leaf to the root, each ``before`` or
    ``after`` the node it is hashed with (both empty for a node without one).
    ``folded_root`` is the root that follows from the path and the row as
    ``delivered``, which may replace columns; it differs from ``root`` when the
    row isn't the one in the manifest.
    """
    values = {c: F.col(c) for c in COLUMNS}
    now = {c: (delivered or {}).get(c, values[c]) for c in COLUMNS}
    same = reduce(lambda a, b: a & b, [now[c].eqNullSafe(values[c]) for c in (delivered or {})], F.lit(True))
    leaves = docs.select("doc_id", "lang", leaf(values).alias("leaf"), F.when(~same, leaf(now)).alias("_now"))
    # A prefix keeps a null language apart from an empty one, and first.
    by_lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    placed = stored(in_order(stored(leaves, "leaves"), by_lang, ["doc_id", "leaf"], "leaves"), "placed")
    lower = hashed_up(placed.select("group", "place", F.col("leaf").alias("node")))
    tops = lower.filter("place = 0").select(F.col("group").alias("_lang"), F.col("root").alias("node"))
    langs = stored(in_order(tops, F.lit(""), ["_lang"], "subroots"), "subroots")
    upper = hashed_up(langs.select("group", "place", "node")).join(langs, ["group", "place"])
    upper = upper.select(F.col("_lang").alias("group"), F.col("node").alias("subroot"), "root", F.col("path").alias("_upper"))
    paths = placed.join(lower.select("group", "place", "path"), ["group", "place"])
    whole = paths.join(bounded_broadcast(upper, langs.count()), "group").withColumn("path", F.concat("path", "_upper"))
    folded = F.aggregate("path", F.coalesce("_now", "leaf"), lambda node, side: digest(side["before"], node, side["after"]))
    return whole.select("doc_id", "leaf", "subroot", "root", "path", folded.alias("folded_root"))


def proof_digest(path: Column) -> Column:
    """One digest of a path's siblings, from the leaf upwards."""
    return digest(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""))
