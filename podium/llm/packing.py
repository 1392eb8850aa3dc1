"""Packing of tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than the capacity. So the plan is made from that small count
table by bin completion, and Spark then gives every piece its place in it.

Bin completion fills one sequence after another around the largest piece left.
It tries the fillings that no other filling dominates, the fullest first, and
turns back once the waste rules out a better plan than the best known one.
Each filling is repeated for as long as its pieces last.

Defined results: a null or empty text is the end id alone; repeated rows are
packed one by one; a text over the capacity is cut; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.batches import WordCache, slices, text_bytes
from podium.llm.tables import gapless_rank, numbered

CAPACITY = 4096
END_ID = 1
# Bytes of text whose words are looked up together.
TEXT_BYTES = 4 << 20
# Runs of letters, single digits and runs of signs.
PARTS = regex.compile(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# A filling: how many pieces of each length share a sequence.
Filling = tuple[tuple[int, int], ...]


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordCache:
    """The ids of single words, as bytes. The tokenizer must drop white space, so that words stand alone.

    Where it also folds case and cuts between letters and signs, the parts of
    a word are remembered as well: there are far fewer of them than words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tool = tokenizers.Tokenizer.from_file(tokenizer_path)
    ids = lambda text: tool.encode(text, add_special_tokens=False).ids
    if ids("a b") != ids("a") + ids("b"):
        raise ValueError("the tokenizer gives white space a meaning")
    splits = ids("A") == ids("a") and json.dumps(PARTS.pattern)[1:-1] in tool.to_str()
    # Up to this letter, lower case is the same everywhere and nothing is composed.
    special = [re.escape(t.content) for t in tool.get_added_tokens_decoder().values()]
    unusual = re.compile("|".join(["[^\\x00-\u012f]", "'", *special])).search
    model = tool.model

    def encode_parts(parts: list[str]) -> Iterator[bytes]:
        # A run of plain letters goes straight to the merges, past normalising and splitting.
        plain = [splits and p.isascii() and p.isalpha() and p.islower() for p in parts]
        others = iter(tool.encode_batch_fast([p for p, easy in zip(parts, plain) if not easy], add_special_tokens=False))
        for p, easy in zip(parts, plain):
            yield np.array([t.id for t in model.tokenize(p)] if easy else next(others).ids, "<u4").tobytes()

    known = WordCache(encode_parts)

    def parts(word: str) -> list[str]:
        if not splits or unusual(word):
            return [word]
        low = word.lower()
        return [low] if low.isalpha() else PARTS.findall(low)

    def encode(new: list[str]) -> Iterator[bytes]:
        cut = [parts(w.strip(" \n")) for w in new]
        known.learn(cut)
        return (b"".join([known[p] for p in c]) for c in cut)

    return WordCache(encode)


def token_ids(raw: np.ndarray, starts: np.ndarray, known: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with an end id, and where each text's ids start (plus the end).

    ``raw`` holds the texts' bytes one after another from ``starts`` on. A word
    is cut after its blank or newline. Each different word is looked up once,
    and numpy puts the ids in order.
    """
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:] = (raw == 32) | (raw == 10)
    cut[starts] = True
    edges = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(raw)]
    coded = pa.Array.from_buffers(pa.string(), len(edges) - 1, buffers).dictionary_encode()
    found = known.of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    word = coded.indices.to_numpy()
    n = sizes[word]
    before = np.append(0, np.cumsum(n))
    at = np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], n) + np.arange(before[-1])
    ids = np.frombuffer(b"".join(found), "<u4")[at]
    ends = before[np.searchsorted(edges, starts)]
    return np.insert(ids, ends[1:], END_ID), ends + np.arange(len(starts))


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian, 4 bytes each) of every piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for batch in batches:
            for part in slices(batch, step=TEXT_BYTES):
                ids, starts = token_ids(*text_bytes(part.column("text")), known)
                sizes = np.diff(starts)
                n = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                # Pieces follow one another just as their ids do.
                edges = np.append(0, np.cumsum(4 * length)).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                columns = [part.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), cut]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def with_copies(sums: int, length: int, n: int) -> int:
    """``sums`` (bit k: the sum k can be made) after up to ``n`` pieces of one length were added."""
    step = 1
    while n:
        taken = min(step, n)
        sums |= sums << taken * length
        n, step = n - taken, 2 * step
    return sums


def dominated(filling: Filling, slack: int, spare: int) -> bool:
    """Whether a piece left over could stand in for shorter pieces of ``filling``, or join it.

    ``spare`` has a bit for each length left over, ``slack`` is the room that the filling leaves.
    """
    sums, shorter = 1, sorted(filling)
    for k in range(len(shorter) + 1):
        near, reach = sums, 0
        while reach < slack:
            step = min(reach + 1, slack - reach)
            near, reach = near | near << step, reach + step
        fits = near & spare
        if k < len(shorter):
            fits &= (2 << shorter[k][0]) - 1
            sums = with_copies(sums, *shorter[k])
        if k and fits >> shorter[k - 1][0] + 1 or not k and fits:
            return True
    return False


def fillings(room: int, counts: dict[int, int], width: int) -> Iterator[Filling]:
    """The fillings of ``room`` that no other dominates, the fullest first and of equal ones that with the longest pieces.

    A table of all sums that the pieces can make leads to each filling without
    a dead end. After ``width`` fillings, dominated ones included, it stops.
    """
    lengths = array("q", sorted(k for k, n in counts.items() if n and k <= room))
    copies = array("q", [counts[k] for k in lengths])
    del counts
    # For each sum, how many of the shortest lengths it takes to make it.
    needs = array("i", [0] + [len(lengths) + 1] * room)
    sums, every = 1, (2 << room) - 1
    for k, (length, n) in enumerate(zip(lengths, copies), 1):
        new = with_copies(sums, length, min(n, room // length)) & every
        fresh, sums = new & ~sums, new
        while fresh:
            needs[fresh.bit_length() - 1] = k
            fresh ^= 1 << fresh.bit_length() - 1
        if sums == every:
            break

    def made(total: int, among: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        for k in range(min(among, bisect_right(lengths, total)), needs[total] - 1, -1):
            length = lengths[k - 1]
            for n in range(min(copies[k - 1], total // length), 0, -1):
                if needs[total - n * length] < k:
                    for rest in made(total - n * length, k - 1):
                        yield ((length, n), *rest)

    spare = sum(1 << k for k in lengths)
    full = (f for total in range(room, -1, -1) if needs[total] <= len(lengths) for f in made(total, len(lengths)))
    for filling in islice(full, width):
        used = sum(1 << k for k, n in filling if n == copies[bisect_right(lengths, k) - 1])
        if not dominated(filling, room - sum(k * n for k, n in filling), spare ^ used):
            yield filling


def longest_first(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """The plan that takes the longest piece that fits at each turn."""
    left, used = dict(sorted(counts.items(), reverse=True)), []
    while left:
        room, filling = capacity, []
        for length, n in left.items():
            if length <= room:
                filling.append((length, min(n, room // length)))
                room -= length * filling[-1][1]
                if not room:
                    break
        times = min(left[k] // n for k, n in filling)
        for k, n in filling:
            left[k] -= n * times
            if not left[k]:
                del left[k]
        used.append((tuple(filling), times))
    return used


def fullest(lengths: list[int], left: dict[int, int], room: int) -> Filling:
    """A filling of ``room`` with the highest sum, of ``lengths`` in falling order; it stops at the first that leaves no room."""
    every, sums, used = (2 << room) - 1, [1], []
    for length in lengths:
        if length <= room and left[length]:
            used.append(length)
            sums.append(with_copies(sums[-1], length, min(left[length], room // length)) & every)
            if sums[-1] >> room:
                break
    total, filling = sums[-1].bit_length() - 1, []
    for length, before in zip(reversed(used), reversed(sums[:-1])):
        n = next(n for n in range(total // length + 1) if before >> total - n * length & 1)
        total -= n * length
        if n:
            filling.append((length, n))
    return tuple(filling)


def best_fit(counts: dict[int, int], capacity: int, longest: int) -> list[tuple[Filling, int]]:
    """The plan that fills up around each piece with what leaves the least room: among the pieces up to ``longest``
    the smallest first, then among all that are left the largest first.

    Keeping the long pieces out lets three or more middling ones share a
    sequence, where the fullest pairs would use them up.
    """
    left, used = dict(counts), []
    short, every = sorted((k for k in counts if k <= longest), reverse=True), sorted(counts, reverse=True)
    for around, lengths in ((short[::-1], short), (every, every)):
        for length in around:
            while left[length]:
                left[length] -= 1
                filling = fullest(lengths, left, capacity - length)
                left[length] += 1
                filling = tuple(sorted((Counter(dict(filling)) + Counter({length: 1})).items(), reverse=True))
                times = min(left[k] // n for k, n in filling)
                for k, n in filling:
                    left[k] -= n * times
                used.append((filling, times))
    return used


def incumbent(counts: dict[int, int], capacity: int, least: int, tries: int = 5) -> list[tuple[Filling, int]]:
    """The best of several best-fit plans: bounds for the long pieces are spread over all lengths, then around a bound that helped."""
    size = lambda used: sum(times for _, times in used)
    best, lengths = longest_first(counts, capacity), sorted(counts)
    low, high, step = 0, len(lengths) - 1, len(lengths)
    while step > 1:
        step, helped = max(1, (high - low) // tries), None
        for k in range(high, low - 1, -step):
            if size(best) == least:
                return best
            used = best_fit(counts, capacity, lengths[k])
            if size(used) < size(best):
                best, helped = used, k
        if helped is None:
            return best
        low, high = max(low, helped - step + 1), min(high, helped + step - 1)
    return best


def plan(counts: dict[int, int], capacity: int = CAPACITY, width: int = 60, most_steps: int = 4_000, patience: int = 400) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for ``counts`` pieces of each length.

    Best-fit plans give the one to beat. The search ends when a plan meets the
    lower bound, all fillings are tried or after ``most_steps``. After
    ``patience`` steps without a better plan it takes back half of its choices,
    so that it doesn't only vary the last few sequences.
    """
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    left = dict(counts)
    best = incumbent(counts, capacity, least)
    best_size = sum(times for _, times in best)
    if best_size == least:
        return best
    # One level for each filling chosen: its longest piece and what is still to try beside it.
    levels: list[tuple[int, Iterator[Filling]]] = []
    chosen: list[tuple[Filling, int]] = []
    waste = size = steps = since = 0
    forward = True

    def take_back() -> None:
        nonlocal waste, size
        filling, times = chosen.pop()
        for k, n in filling:
            left[k] += n * times
        waste -= times * (capacity - sum(k * n for k, n in filling))
        size -= times

    while steps <= most_steps:
        steps, since = steps + 1, since + (not forward)
        if forward and since > patience:
            for _ in range(len(chosen) // 2):
                take_back()
                levels.pop()
            forward, since = False, 0
        lengths = sorted((k for k, n in left.items() if n), reverse=True) if forward else []
        if forward and not lengths:
            if size < best_size:
                best, best_size, since = list(chosen), size, 0
            if size == least:
                return best
            forward = False
        if forward and waste > (best_size - 1) * capacity - total:
            forward = False
        if forward:
            levels.append((lengths[0], fillings(capacity - lengths[0], left | {lengths[0]: left[lengths[0]] - 1}, width)))
        elif chosen:
            take_back()
        else:
            return best
        longest, rest = levels[-1]
        filling = next(rest, None)
        if filling is None:
            levels.pop()
            forward = False
            if not levels:
                return best
            continue
        filling = tuple(sorted((Counter(dict(filling)) + Counter({longest: 1})).items(), reverse=True))
        times = min(left[k] // n for k, n in filling)
        for k, n in filling:
            left[k] -= n * times
        chosen.append((filling, times))
        waste += times * (capacity - sum(k * n for k, n in filling))
        size += times
        forward = True
    return best


def places(used: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Length, first and last rank, pieces per sequence, first sequence and offset of each group of pieces."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in used:
        offset = 0
        for length, n in filling:
            first = ranks.get(length, 0)
            ranks[length] = first + n * times
            rows.append((length, first, first + n * times - 1, n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """All pieces with ``sequence_id`` and ``offset``; ``ids_crc32`` and, unless dropped, the ``ids``."""
    cut = pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids"))
    cut = numbered(cut if keep_ids else cut.drop("ids"), "pieces")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # At most one row for each length in each filling: small however large the corpus.
    groups = docs.sparkSession.createDataFrame(
        places(plan(counts, capacity)), "length bigint, first bigint, last bigint, per bigint, sequence bigint, at bigint"
    )
    ranked = gapless_rank(cut.select("row", "length"), ["length"], "row", "rank")
    k = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(groups), "length").filter("rank between first and last").select(
        "row", (F.col("sequence") + F.floor(k / F.col("per"))).alias("sequence_id"), (F.col("at") + k % F.col("per") * F.col("length")).alias("offset")
    )
    return cut.join(placed, "row").drop("row")
