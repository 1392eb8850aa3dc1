"""Near-duplicate search by SimHash with bit-sliced comparison.

Fingerprints that differ in few bits agree in some part of them. Each one is
filed under several such parts, and the fingerprints filed together are
compared in vertical layout: one word holds the same bit of 64 fingerprints,
and carry-save counters add up their differences all at once. Words in which
every distance has passed the radius are abandoned.

Defined results: a null or blank text has fingerprint zero and links like any
other; repeated rows share their component; a null ``doc_id`` never names a
component unless all its members lack one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.batches import slices
from podium.llm.components import components
from podium.llm.tables import row_numbers, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
FULL = np.uint64(2**64 - 1)
# Fingerprints compared at once; a fuller file is dealt out in cells of this size.
CELL = 4096
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, width: int) -> int:
    """The bits set in more than half of the shingles' hashes."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - width + 1)].tolist()
    stops = ends[min(width, len(words)) - 1 :].tolist()
    hashes = np.array(list(map(xxhash.xxh64_intdigest, [line[a:b] for a, b in zip(starts, stops)], repeat(SEED))), "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bits = np.array([fingerprint(t, width) for t in part.column("text").to_pylist()], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def near(bits: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each fingerprint the places of all within ``radius`` bits, itself included.

    The counters start so high that they overflow once a distance passes the radius.
    """
    n, levels = len(bits), max(1, radius.bit_length())
    words = -(-n // BITS)
    planes = np.zeros((BITS, words * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(np.unpackbits(bits.view(np.uint8).reshape(n, 8), axis=1, bitorder="little"), axis=0, bitorder="little").T
    planes = planes.view(np.uint64)
    head_start = (1 << levels) - 1 - radius
    for at in range(0, n, BITS):
        asked = bits[at : at + BITS]
        live = np.arange(words)
        over = np.zeros((len(asked), words), np.uint64)
        if n % BITS:
            over[:, -1] = FULL << np.uint64(n % BITS)
        counters = [np.full_like(over, FULL if head_start >> k & 1 else 0) for k in range(levels)]
        for bit in range(BITS):
            own = np.where(asked >> np.uint64(bit) & np.uint64(1), FULL, np.uint64(0))
            carry = planes[bit, live] ^ own[:, None]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
            if bit % 8 == 7:
                stay = (over != FULL).any(axis=0)
                if not stay.all():
                    live, over, counters = live[stay], over[:, stay], [c[:, stay] for c in counters]
        close = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8), axis=1, bitorder="little")
        places = (live[:, None] * BITS + np.arange(BITS)).ravel()
        for k, row in enumerate(close):
            yield at + k, places[row.view(bool)]


def joined(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every group of near fingerprints through its first member."""
    label = np.arange(len(bits))
    for _, places in near(bits, radius):
        if len(places) > 1:
            found = label[places]
            if found.min() != found.max():
                label[np.isin(label, found)] = found.min()
    tied = np.flatnonzero(label != np.arange(len(bits)))
    return bits[tied], bits[label[tied]]


def cut(start: int, width: int, parts: int) -> list[tuple[int, int]]:
    """``parts`` nearly equal stretches (start, width)."""
    edges = [start + width * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def files(bits: Column, radius: int) -> Column:
    """The keys under which a fingerprint is filed.

    With ``radius`` differing bits, one of ``radius + 1`` parts agrees, and so
    does one of as many parts of the rest. Both make one key.
    """
    take = lambda value, start, width: F.shiftrightunsigned(value, start).bitwiseAND((1 << width) - 1)
    keys = []
    for k, (start, width) in enumerate(cut(0, BITS, radius + 1)):
        low = take(bits, 0, start) if start else F.lit(0).cast("long")
        rest = F.shiftleft(F.shiftrightunsigned(bits, start + width), start) if start + width < BITS else F.lit(0).cast("long")
        for j, (at, size) in enumerate(cut(0, BITS - width, radius + 1)):
            keys.append(F.xxhash64(F.lit(k), F.lit(j), take(bits, start, width), take(low.bitwiseOR(rest), at, size)))
    return F.array(*keys)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``bits`` within ``radius`` of each other, not one link per pair."""
    filed = distinct.select("bits", F.explode(files(F.col("bits"), radius)).alias("file"))
    counts = filed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    cells = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("bits", F.lit(1)), cells).cast("int")
    # A full file becomes cells; each pair of cells meets once.
    dealt = (
        filed.join(counts, "file").select("bits", "file", own.alias("own"), F.explode(F.sequence(F.lit(0), cells - 1)).alias("other"))
        .select("bits", F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held_bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _then_none(batches):
            if batch is not None:
                held_cell = np.append(held_cell, batch.column("cell").to_numpy())
                held_bits = np.append(held_bits, batch.column("bits").to_numpy().view(np.uint64))
                whole = int(np.searchsorted(held_cell, held_cell[-1])) if len(held_cell) else 0
            else:
                whole = len(held_cell)
            edges = np.append(np.flatnonzero(np.diff(held_cell[:whole], prepend=held_cell[:1] - 1)), whole)
            at = 0
            while at < len(edges) - 1:
                # As many whole cells as fill a comparison, one at least.
                to = max(at + 1, int(np.searchsorted(edges, edges[at] + CELL // 8, side="right")) - 1)
                a, b = joined(np.unique(held_bits[edges[at] : edges[to]]), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                at = to
            held_cell, held_bits = held_cell[whole:], held_bits[whole:]

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable over links."""
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(distinct, radius))
    placed = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(firsts, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` from each component, the one with the smallest ``doc_id`` (null last), with all its columns.

    Rows are told apart by number, so neither repeated nor missing ids matter.
    """
    rows = row_numbers(docs, "documents")
    place = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("doc_id"), "document.text"), width, radius)
    others = stored(found.filter("doc_id.row <> component_id.row").select("doc_id.row"), "near")
    return rows.join(others, "row", "left_anti").select("document.*")
