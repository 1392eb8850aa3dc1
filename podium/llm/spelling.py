"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are vectors of letter counts. One edit changes such a vector by one more
and one fewer letter at most, a distance of two, so a k-d tree over the counts
leaves few words to compare: a search skips every box that lies further away.
What remains is compared letter by letter, one pair of lengths at a time.

A first tree, grown from a bounded sample, only deals the words out: each word
belongs to the task of its own box and is looked up in all boxes near enough.
Every task then grows a tree over the words it owns. Which boxes the sample
gives changes the tasks' sizes, never the result.

Defined results: a null or empty text has no words; repeated rows count each
time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import bounded_sample, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that a task is meant to own, and words that the dealing tree is grown from.
TASK_WORDS, SAMPLE_WORDS = 8_000, 50_000
# Letters share a count when their code points agree in the last five bits; distances can only shrink by that.
COUNTS = 32
BOX_VECTORS = 64
# Pairs compared at once.
PAIRS = 1 << 20

# A box of vectors, or a letter and a count that divide the vectors of two trees: up to the count, and above it.
Tree = np.ndarray | tuple[int, int, "Tree", "Tree"]


def words(docs: DataFrame, shortest: int, fewest: int, change: Column | None = None) -> DataFrame:
    """``word`` and its number ``n``: runs of letters of all texts, with A to Z in lower case, of at least ``shortest``
    letters and ``fewest`` occurrences. ``change`` may alter a ``run`` of a row before it is counted."""
    low = F.translate("text", CAPITALS, SMALL)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit(LETTERS), F.lit(0))).alias("run"))
    word = F.col("run") if change is None else change
    return runs.select(word.alias("word")).filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= fewest)


def letter_matrix(texts: list[str], length: int) -> np.ndarray:
    """A row of code points for each of ``texts``, which all have ``length`` letters."""
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    at = np.arange(len(letters))[:, None] * COUNTS + letters % COUNTS
    return np.bincount(at.ravel(), minlength=len(letters) * COUNTS).reshape(-1, COUNTS).astype(np.int32)


def counts_of(texts: list[str]) -> np.ndarray:
    """The letter counts of words of any lengths."""
    lengths = np.array([len(t) for t in texts])
    vectors = np.zeros((len(texts), COUNTS), np.int32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors[rows] = letter_counts(letter_matrix([texts[r] for r in rows], int(length)))
    return vectors


def grow(vectors: np.ndarray, rows: np.ndarray, most: int) -> Tree:
    """A k-d tree over ``rows``, cut at the letter and count that divide them best, down to boxes of about ``most``."""
    if len(rows) <= most:
        return rows
    here = vectors[rows]
    middle = np.sort(here, axis=0)[(len(rows) - 1) // 2]
    cuts = np.concatenate([middle, np.maximum(middle - 1, 0)])
    above = (np.tile(here, 2) > cuts).sum(axis=0)
    best = int(np.argmin(np.abs(2 * above - len(rows))))
    if above[best] in (0, len(rows)):
        return rows
    over = here[:, best % COUNTS] > cuts[best]
    return best % COUNTS, int(cuts[best]), grow(vectors, rows[~over], most), grow(vectors, rows[over], most)


def near_boxes(tree: Tree, vectors: np.ndarray, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each box with the ``rows`` of ``vectors`` that can reach it by adding up to ``more`` and taking up to ``fewer`` letters (1 at most)."""
    if not len(rows):
        return
    if isinstance(tree, np.ndarray):
        yield tree, rows
        return
    letter, cut, low, high = tree
    gap = vectors[rows, letter] - cut
    down, up = np.maximum(gap, 0), np.maximum(1 - gap, 0)
    for side, lost, gained in ((low, down, 0), (high, 0, up)):
        fewer_left, more_left = fewer - lost, more - gained
        stays = (fewer_left >= 0) & (more_left >= 0)
        yield from near_boxes(side, vectors, rows[stays], more_left[stays], fewer_left[stays])


def near_vectors(asked: np.ndarray, held: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``asked`` and ``held`` with ``more`` letters added and ``fewer`` taken at most.

    Both numbers are 1 at most. No count of such a pair differs by more than
    one, so its L1 distance is the squared distance too, which one matrix
    product gives for a whole box. The lengths then rule out two letters more
    or two fewer.
    """
    every, found = np.arange(len(asked)), []
    ask, hold = asked.astype(float), held.astype(float)
    ask_square, hold_square = (ask * ask).sum(axis=1), (hold * hold).sum(axis=1)
    ask_length, hold_length = asked.sum(axis=1), held.sum(axis=1)
    for box, rows in near_boxes(grow(held, np.arange(len(held)), BOX_VECTORS), asked, every, np.full(len(asked), more), np.full(len(asked), fewer)):
        for at in range(0, len(rows), 4096):
            some = rows[at : at + 4096]
            apart = ask_square[some][:, None] + hold_square[box] - 2 * (ask[some] @ hold[box].T)
            a, b = np.nonzero(apart <= more + fewer)
            a, b = some[a], box[b]
            longer = hold_length[b] - ask_length[a]
            fits = (longer <= more) & (-longer <= fewer)
            found.append((a[fits], b[fits]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (every[:0], every[:0])


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, where ``long`` has a letter more, by that letter."""
    length = short.shape[1]
    same = short == long[:, :length]
    if long.shape[1] == length:
        return same.sum(axis=1) == length - 1
    # All letters agree up to some place, and from there on one place further.
    shifted = short == long[:, 1:]
    before = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    after = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    return before + after >= length


def edit_pairs(asked: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two letter matrices, each of one length, that are one edit apart."""
    (ask, asked_of), (hold, held_of) = (np.unique(letter_counts(m), axis=0, return_inverse=True) for m in (asked, held))
    a, b = near_vectors(ask, hold, int(held.shape[1] >= asked.shape[1]), int(held.shape[1] <= asked.shape[1]))
    # Words with the same vector lie together; every pair of vectors becomes the pairs of their words.
    by_ask, by_hold = np.argsort(asked_of.ravel(), kind="stable"), np.argsort(held_of.ravel(), kind="stable")
    n_ask, n_hold = np.bincount(asked_of.ravel()), np.bincount(held_of.ravel())
    from_ask, from_hold = np.cumsum(n_ask) - n_ask, np.cumsum(n_hold) - n_hold
    sizes = n_ask[a] * n_hold[b]
    ends = np.cumsum(sizes)
    at = 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, side="right")))
        pair = np.repeat(np.arange(at, to), sizes[at:to])
        k = np.arange(len(pair)) - np.repeat(ends[at:to] - sizes[at:to] - (ends[at - 1] if at else 0), sizes[at:to])
        x = by_ask[from_ask[a[pair]] + k // n_hold[b[pair]]]
        y = by_hold[from_hold[b[pair]] + k % n_hold[b[pair]]]
        near = one_edit(asked[x], held[y]) if held.shape[1] >= asked.shape[1] else one_edit(held[y], asked[x])
        yield x[near], y[near]
        at = to


def nearest(table: pa.Table) -> pa.Table:
    """For the words of one task, how many owned words are near each, and the most frequent of these."""
    texts, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    owned, lengths = table.column("owned").to_numpy(zero_copy_only=False), np.array([len(t) for t in texts])
    by_length = {int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)}
    matrices = {length: letter_matrix(list(texts[rows]), length) for length, rows in by_length.items()}
    # The place of each word when the most frequent comes first and, of equal ones, the smaller text.
    place = np.empty(len(texts), np.int64)
    place[np.lexsort((np.argsort(np.argsort(texts)), -n))] = np.arange(len(texts))
    by_place = np.argsort(place)
    count, best = np.zeros(len(texts), np.int64), np.full(len(texts), len(texts))
    for length, rows in by_length.items():
        for other in (length - 1, length, length + 1):
            mine = owned[by_length[other]] if other in by_length else np.zeros(0, bool)
            if mine.any():
                for x, y in edit_pairs(matrices[length], matrices[other][mine]):
                    x, y = rows[x], by_length[other][mine][y]
                    count += np.bincount(x, minlength=len(texts))
                    np.minimum.at(best, x, place[y])
    some = np.flatnonzero(count)
    first = by_place[best[some]]
    return pa.table({"word": pa.array(texts[some], pa.string()), "n_near": count[some], "near_n": n[first], "near": pa.array(texts[first], pa.string())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, the most frequent near word ``near`` and its number ``near_n``, for words with a near one."""
    sample = [r.word for r in bounded_sample(vocabulary.select("word"), "word", SAMPLE_WORDS).collect()]
    tasks = -(-vocabulary.count() // TASK_WORDS)
    vectors = counts_of(sample)
    tree = grow(vectors, np.arange(len(sample)), max(8, len(sample) // max(tasks, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = counts_of(batch.column("word").to_pylist())
            every = np.arange(len(counts))
            boxes = {int(box[0]) if len(box) else 0: rows for box, rows in near_boxes(tree, counts, every, 0 * every, 0 * every)}
            for box, rows in near_boxes(tree, counts, every, 0 * every + 1, 0 * every + 1):
                name = int(box[0]) if len(box) else 0
                owned = np.isin(rows, boxes.get(name, every[:0]))
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(rows), name)), pa.array(owned)], ["word", "n", "box", "owned"])

    dealt = vocabulary.select("word", "n").mapInArrow(deal, "word string, n bigint, box bigint, owned boolean")
    found = dealt.groupBy("box").applyInArrow(nearest, "word string, n_near bigint, near_n bigint, near string")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select("word", "n_near", "first.near", "first.near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``forms`` (word, form), which never lead in a circle.

    Each round doubles the steps taken, so few rounds follow chains of any length.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        now = stored(reached.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "forms")
        if now.filter("_next is not null").isEmpty():
            return now.select("word", "root")
        reached = now.drop("_next")


def variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every row of ``vocabulary`` (word, n).

    A word's form is its most frequent near word (of equal ones the smallest
    text), if that occurs at least ``times`` as often, 2 or more; the root is
    where forms lead in the end.
    """
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    frequent = F.col("near_n") >= times * F.col("n")
    known = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")),
        "variants",
    )
    ends = roots(known.filter("form is not null"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
