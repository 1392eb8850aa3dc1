"""Removal of byte spans that repeat anywhere in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller ``doc_id``, or before it in the same one.

1. Each task builds suffix arrays over shards of its texts and settles the
   repeats inside a shard.
2. What is left is cut into runs of starts that share an anchor, a hash chosen
   by content. Runs of all shards meet by anchor, in compact sorted blocks.
   Runs with equal hashes of their content settle at once.
3. Runs with a common anchor but different surroundings overlap in part. Their
   bytes are fetched and go through suffix arrays again, side by side. Where
   they fill several shards, binary search in the earlier shards' suffix arrays
   finds the repeats, byte by byte.

An anchor with very many different surroundings is split into its single
strings, which meet by 128-bit BLAKE2 digests instead, and repeats are settled
within a task before anything is sent. So no frequent passage gathers in one task.

Defined results: null texts count as empty. Repeated rows are one document
and each of them gets its result; different texts under one ``doc_id`` are
different documents, one after another. Ids may be of any type that can be
sorted. A row without ``doc_id`` has no place in
the order: it stays whole and nothing is compared with it. An empty table
gives an empty result.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from podium.llm.batches import slices
from podium.llm.suffixes import MIX, anchored, contains, shares_prefix, suffix_array
from podium.llm.tables import numbered, stored

LENGTH = 100
SHARD_BYTES = 1 << 20
# Runs held in a task before they are sent on.
HELD_RUNS = 2_000_000
# Single strings remembered in a task to settle their repeats there.
HELD_STRINGS = 400_000
# Different surroundings of one anchor beyond which its strings travel one by one.
MANY = 10_000
REPEATED, UNSURE, CROWDED = 0, 1, 2


@dataclass
class Runs:
    """Runs of ``n`` neighbouring starts in a document, named by anchor and content."""

    anchor: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    n: np.ndarray

    TYPES = (np.uint64, np.uint64, np.int64, np.int64, np.int32)

    def columns(self) -> list[np.ndarray]:
        return [self.anchor, self.content, self.doc, self.start, self.n]

    def __len__(self) -> int:
        return len(self.doc)

    def __getitem__(self, rows: np.ndarray | slice) -> Runs:
        return Runs(*[c[rows] for c in self.columns()])

    @classmethod
    def joined(cls, parts: Iterable[Runs]) -> Runs:
        columns = list(zip(*[p.columns() for p in parts])) or [()] * 5
        return cls(*[np.concatenate([np.zeros(0, t), *c]).astype(t) for c, t in zip(columns, cls.TYPES)])

    def block(self) -> bytes:
        """All columns with equal bytes of neighbouring values side by side, which compresses well."""
        return b"".join(np.ascontiguousarray(c.astype(t).view(np.uint8).reshape(len(self), -1).T).tobytes() for c, t in zip(self.columns(), self.TYPES))

    @classmethod
    def read(cls, block: bytes) -> Runs:
        sizes = [np.dtype(t).itemsize for t in cls.TYPES]
        n, at, columns = len(block) // sum(sizes), 0, []
        for size, t in zip(sizes, cls.TYPES):
            raw = np.frombuffer(block, np.uint8, n * size, at).reshape(size, n)
            columns.append(np.ascontiguousarray(raw.T).reshape(-1).view(t))
            at += n * size
        return cls(*columns)


@dataclass
class Shard:
    """Stretches of documents in corpus order, one after another."""

    text: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    stretch: np.ndarray
    full: np.ndarray

    @classmethod
    def of(cls, stretches: list[tuple[int, int, int, bytes]]) -> Shard:
        """From (document, place, number of starts, bytes)."""
        stretches = sorted(stretches, key=lambda s: s[:2])
        sizes = [len(s[3]) for s in stretches]
        first = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        offset = np.arange(sum(sizes)) - first
        return cls(
            np.frombuffer(b"".join(s[3] for s in stretches), np.uint8),
            np.repeat(np.array([s[0] for s in stretches], np.int64), sizes),
            np.repeat(np.array([s[1] for s in stretches], np.int64), sizes) + offset,
            np.repeat(np.arange(len(sizes)), sizes),
            offset < np.repeat([s[2] for s in stretches], sizes),
        )

    def repeated(self, length: int) -> np.ndarray:
        """Marks each full string that starts earlier in the shard as well."""
        marks = np.zeros(len(self.text), bool)
        order = suffix_array(self.text, length)
        shared = shares_prefix(self.text, order, length)
        tied = (shared | np.append(shared[1:], False)) & self.full[order]
        at, group = order[tied], np.cumsum(~shared)[tied]
        if len(at):
            begins = np.flatnonzero(np.append(True, np.diff(group) != 0))
            first = np.repeat(np.minimum.reduceat(at, begins), np.diff(np.append(begins, len(at))))
            marks[at] = (self.doc[first] != self.doc[at]) | (self.place[first] != self.place[at])
        return marks

    def runs(self, chosen: np.ndarray, value: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last places of the stretches of ``chosen`` starts with one ``value``, ``most`` long at most."""
        at = np.flatnonzero(chosen)
        if not len(at):
            return at, at
        stretch, value = self.stretch[at], value[at]
        fresh = np.append(True, (at[1:] - at[:-1] > 1) | (stretch[1:] != stretch[:-1]) | (value[1:] != value[:-1]))
        if most:
            k = np.arange(len(at))
            fresh |= (k - np.maximum.accumulate(np.where(fresh, k, 0))) % most == 0
        begins = np.flatnonzero(fresh)
        return at[begins], at[np.append(begins[1:], len(at)) - 1]

    def marked(self, marks: np.ndarray) -> Runs:
        """The runs of marked starts."""
        a, b = self.runs(marks, np.zeros(len(marks), bool))
        none = np.zeros(len(a), np.uint64)
        return Runs(none, none, self.doc[a], self.place[a], b - a + 1)


def named_runs(shard: Shard, repeated: np.ndarray, length: int) -> Runs:
    """The runs that hold a start not yet known to be a repeat, with anchor and content.

    A run has ``length`` starts at most, so its first and last string cover it.
    """
    if len(shard.text) < length:
        return Runs.joined([])
    anchor, whole = anchored(shard.text, length)
    a, b = shard.runs(shard.full, np.append(anchor, np.zeros(length - 1, np.uint64)), length)
    new = np.append(0, np.cumsum(~repeated))
    kept = new[b + 1] > new[a]
    a, b = a[kept], b[kept]
    n = b - a + 1
    return Runs(anchor[a], (whole[a] * MIX[1] ^ whole[b]) * MIX[2] + n.astype(np.uint64), shard.doc[a], shard.place[a], n)


def settle(runs: Runs) -> tuple[Runs, Runs]:
    """The first of all equal runs, sorted, and the later ones, which are repeats."""
    runs = runs[np.lexsort((runs.start, runs.doc, runs.content, runs.anchor))]
    if not len(runs):
        return runs, runs
    fresh = np.append(True, (np.diff(runs.anchor) != 0) | (np.diff(runs.content) != 0))
    first = runs[np.maximum.accumulate(np.where(fresh, np.arange(len(runs)), 0))]
    later = (first.doc != runs.doc) | (first.start != runs.start)
    return runs[fresh], runs[later]


def surroundings(runs: Runs) -> np.ndarray:
    """For each of the sorted runs, how many share its anchor."""
    return np.searchsorted(runs.anchor, runs.anchor, side="right") - np.searchsorted(runs.anchor, runs.anchor, side="left")


def stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Texts in stretches of half a shard at most, each with the bytes that its last string needs."""
    for batch in batches:
        for part in slices(batch):
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                raw = (text or "").encode()
                starts = len(raw) - length + 1
                for at in range(0, starts, SHARD_BYTES // 2):
                    n = min(SHARD_BYTES // 2, starts - at)
                    yield doc, at, n, raw[at : at + n + length - 1]


def shards(parts: Iterator[tuple[int, int, int, bytes]]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Gather stretches up to the size of a shard."""
    held, size = [], 0
    for part in parts:
        if held and size + len(part[3]) >= SHARD_BYTES:
            yield held
            held, size = [], 0
        held.append(part)
        size += len(part[3])
    if held:
        yield held


def scan(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Blocks of runs by ``bucket`` and ``kind``: None for runs to compare, else what is known of them."""

    def send(held: list[Runs], known: list[Runs]) -> Iterator[pa.RecordBatch]:
        runs, later = settle(Runs.joined(held))
        crowded = surroundings(runs) > MANY
        # One run without starts tells other tasks that the anchor is crowded.
        _, one = np.unique(runs.anchor[crowded], return_index=True)
        signs = runs[crowded][one]
        signs.n, signs.content = np.zeros(len(signs), np.int32), np.zeros(len(signs), np.uint64)
        rest = Runs.joined([runs[~crowded], signs])
        bucket = (rest.anchor >> np.uint64(7)) % np.uint64(buckets)
        by = np.argsort(bucket, kind="stable")
        rest, bucket = rest[by], bucket[by].astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        rows = [(int(bucket[a]), None, rest[a:b].block()) for a, b in zip(edges, edges[1:])]
        for kind, those in ((REPEATED, Runs.joined([later, *known])), (CROWDED, runs[crowded])):
            rows += [((at // 50_000 + int(those.doc[at])) % buckets, kind, those[at : at + 50_000].block()) for at in range(0, len(those), 50_000)]
        for at in range(0, len(rows), 1000):
            part = list(zip(*rows[at : at + 1000]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "kind", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = [], []
        for parts in shards(stretches(batches, length)):
            shard = Shard.of(parts)
            repeated = shard.repeated(length)
            known.append(shard.marked(repeated))
            held.append(named_runs(shard, repeated | ~shard.full, length))
            if sum(map(len, held)) > HELD_RUNS:
                yield from send(held, known)
                held, known = [], []
        yield from send(held, known)

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "bucket int, kind int, block binary")


def compared(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n``, ``anchor`` and ``kind`` of all runs that repeat or may repeat in part."""

    def rows(runs: Runs, kind: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        kinds = np.broadcast_to(np.int32(kind), len(runs))
        columns = [runs.doc, runs.start, runs.n.astype(np.int32), runs.anchor.view(np.int64), kinds]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["doc_id", "start", "n", "anchor", "kind"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for kind, block in zip(batch.column("kind").to_pylist(), batch.column("block").to_pylist()):
                if kind is None:
                    held.append(Runs.read(block))
                else:
                    yield from rows(Runs.read(block), kind)
        if held:
            runs, later = settle(Runs.joined(held))
            yield from rows(later[later.n > 0], REPEATED)
            others = surroundings(runs)
            signed = np.isin(runs.anchor, runs.anchor[runs.n == 0]) | (others > MANY)
            open_ = (signed | (others > 1)) & (runs.n > 0)
            yield from rows(runs[open_], np.where(signed, CROWDED, UNSURE)[open_])

    return blocks.repartition("bucket").mapInArrow(run, "doc_id bigint, start bigint, n int, anchor bigint, kind int")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with its text compressed to ``_packed``, which halves what a join has to move."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [press.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    schema = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, schema)


def pieces_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """The rows of :func:`fetched`, one after another, from batches with ``doc_id``, ``text`` and ``runs``.

    A frequent passage makes far more rows than there are documents, so none
    are gathered here but the strings remembered, ``HELD_STRINGS`` at most.
    """
    press = zstandard.ZstdDecompressor()
    seen: dict[tuple[int, int], tuple[int, int]] = {}
    for batch in batches:
        for doc, text, runs in zip(*[batch.column(c) for c in ("doc_id", "text", "runs")]):
            doc, raw = doc.as_py(), press.decompress(text.as_py())
            for a, n, anchor, kind in zip(*[runs.values.field(c).to_pylist() for c in ("start", "n", "anchor", "kind")]):
                piece = raw[a : a + n + length - 1]
                if kind == UNSURE:
                    yield anchor, None, doc, a, n, piece
                    continue
                for k in range(n):
                    h = struct.unpack("<qq", blake2b(piece[k : k + length], digest_size=16).digest())
                    # The first string of a kind in this task speaks for all; a later, smaller one takes its place.
                    first = seen.get(h)
                    if first is None or (doc, a + k) < first:
                        if len(seen) >= HELD_STRINGS:
                            seen.clear()
                        seen[h] = doc, a + k
                        yield *h, doc, a + k, 1, None
                    elif first != (doc, a + k):
                        yield None, None, doc, a + k, 1, None


def fetched(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of open runs by ``route``, their anchor.

    Strings at crowded anchors have no bytes: ``route`` and ``mark`` are the two
    halves of the string's digest. Rows without ``route`` are repeats already.
    """
    wanted = runs.filter(f"kind <> {REPEATED}").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "kind")).alias("runs"))
    texts = packed(docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        rows = pieces_of(batches, length)
        while part := list(islice(rows, 10_000)):
            columns = [pa.array(c, t) for c, t in zip(zip(*part), types)]
            yield pa.RecordBatch.from_arrays(columns, ["route", "mark", "doc_id", "start", "n", "raw"])

    return texts.join(wanted, "doc_id").mapInArrow(run, "route bigint, mark bigint, doc_id bigint, start bigint, n int, raw binary")


def resolved(pieces: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``n`` of the repeated starts among fetched runs; a start may be listed twice.

    A route has ``MANY`` runs at most, each of ``length`` starts at most, so what
    a task remembers of it stays small.
    """

    def rows(runs: Runs) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (runs.doc, runs.start, runs.n.astype(np.int32))], ["doc_id", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The anchor that goes on in the next shard, and its strings in the shards so far.
        route, before = None, []

        def finish(parts: list[tuple], following: int | None) -> Iterator[pa.RecordBatch]:
            nonlocal route, before
            shard = Shard.of([p[1:] for p in parts])
            yield rows(shard.marked(shard.repeated(length)))
            if parts[0][0] == route:
                # Pieces arrive in corpus order within a route, so what was seen before is earlier.
                more = Shard.of([p[1:] for p in parts if p[0] == route])
                at = np.flatnonzero(more.full)
                marks = np.zeros(len(more.text), bool)
                for text, order in before:
                    marks[at] |= contains(text, order, more.text, at, length)
                yield rows(more.marked(marks))
            if following != route:
                route, before = following, []
            if parts[-1][0] == route:
                last = Shard.of([p[1:] for p in parts if p[0] == route])
                order = suffix_array(last.text, length)
                before.append((last.text, order[last.full[order]]))

        held, size = [], 0
        for batch in batches:
            for piece in zip(*[batch.column(c).to_pylist() for c in ("route", "doc_id", "start", "n", "raw")]):
                if held and piece[:3] == held[-1][:3]:
                    continue
                if held and size + len(piece[4]) >= SHARD_BYTES:
                    yield from finish(held, piece[0])
                    held, size = [], 0
                held.append(piece)
                size += len(piece[4])
        if held:
            yield from finish(held, None)

    whole = pieces.filter("raw is not null").repartition("route").sortWithinPartitions("route", "doc_id", "start")
    single = pieces.filter("raw is null and route is not null")
    first = single.groupBy("route", "mark").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("strings")).filter("strings > 1")
    later = single.join(first, ["route", "mark"]).filter(F.struct("doc_id", "start") > F.col("first"))
    columns = ["doc_id", "start", "n"]
    return (
        whole.mapInArrow(run, "doc_id bigint, start bigint, n int")
        .unionByName(later.select(columns)).unionByName(pieces.filter("raw is null and route is null").select(columns))
    )


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: every start of a string that also starts earlier, in runs."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(compared(scan(docs, length, buckets)), "runs")
    found = resolved(stored(fetched(docs, runs, length), "pieces"), length)
    return runs.filter(f"kind = {REPEATED}").select("doc_id", "start", "n").unionByName(found)


def covered(starts: np.ndarray, n: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The maximal stretches of bytes under strings of ``length`` bytes that begin in the given runs."""
    by = np.argsort(starts, kind="stable")
    a, b = starts[by], np.maximum.accumulate((starts + n + length - 1)[by])
    fresh = np.flatnonzero(np.append(True, a[1:] > b[:-1])[: len(a)])
    return list(zip(a[fresh].tolist(), b[np.append(fresh[1:], len(a)) - 1].tolist())) if len(a) else []


def whole_characters(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of UTF-8 text, widened to the characters that they touch."""
    inside = lambda at: at < len(raw) and raw[at] & 0xC0 == 0x80
    wide, end = [], 0
    for a, b in spans:
        while inside(a):
            a -= 1
        while inside(b):
            b += 1
        wide.append((max(a, end), b))
        end = b
    return wide


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_place``, a number that grows with ``doc_id`` in its own type; null without an id.

    Equal rows share it; rows with one id but different texts don't.
    """
    ids = docs.select("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and ids.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.withColumn("_place", F.col("doc_id").cast("long"))
    keyed = docs.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    known = keyed.filter("doc_id is not null").select("doc_id", "_text").distinct().orderBy("doc_id", "_text")
    return stored(keyed.join(numbered(known, "ids", "_place"), ["doc_id", "_text"], "left").select(*docs.columns, "_place"), "ordered")


def without_repeats(docs: DataFrame, length: int = LENGTH, characters: bool = False) -> DataFrame:
    """One row per document: ``document`` (its columns but the text), ``n_bytes``, ``n_removed``,
    ``spans`` (start and end of each stretch removed) and ``kept``, the bytes that stay.

    With ``characters``, a character that loses some of its bytes goes as a whole.
    """
    ordered = in_order(docs)
    place = F.col("_place").alias("doc_id")
    spans = repeats(ordered.select(place, "text"), length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    texts = packed(ordered.select(place, rest, "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in (part for batch in batches for part in slices(batch)):
            rows = []
            for text, runs in zip(part.column("text"), part.column("runs")):
                raw, gone = press.decompress(text.as_py()), []
                if runs.is_valid:
                    gone = covered(*[runs.values.field(c).to_numpy() for c in ("start", "n")], length)
                if characters:
                    gone = whole_characters(raw, gone)
                edges = [0, *[x for span in gone for x in span], len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), [{"start": a, "end": b} for a, b in gone], kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), span, pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("document"), *columns], ["document", "n_bytes", "n_removed", "spans", "kept"])

    kind = texts.schema["document"].dataType.simpleString()
    return texts.join(spans, "doc_id", "left").select("document", "text", "runs").mapInArrow(
        run, f"document {kind}, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def shortened(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated spans cut from their text, and ``n_chars`` kept in step where present.

    A character that lost some of its bytes goes as a whole.
    """
    done = without_repeats(docs, length, characters=True)
    columns = {c: F.col("document").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return done.select("document", F.col("kept").cast("string").alias("text")).select(*[columns[c].alias(c) for c in docs.columns])
