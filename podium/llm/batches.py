"""Arrow batches of texts for operators whose inner loops are numpy or tokenizer calls."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str = "text", step: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``step`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + step, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each starts (plus the end). Null is empty."""
    column = pc.fill_null(column, "")
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def stretches(raw: np.ndarray, starts: np.ndarray, more: int = 0, step: int = STEP_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Cut the bytes of texts every ``step`` bytes, so that a long text needs no more memory than a short one.

    Gives each stretch with up to ``more`` bytes that follow it, the starts of
    the texts in it, and its own length.
    """
    for at in range(0, max(1, len(raw)), step):
        part = raw[at : at + step + more]
        yield part, np.clip(starts - at, 0, len(part)), min(step, len(raw) - at)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` between neighbouring ``starts``; an empty stretch gives 0."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, starts[full], axis=0)
    return total


class WordCache(dict):
    """What ``encode`` makes of a word, kept for the words seen lately.

    Corpora repeat their words, so most lookups cost one dictionary access.
    The cache is emptied when it would outgrow ``limit`` words.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = 600_000) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, texts: list[list]) -> None:
        """Make sure that every word of ``texts`` is present."""
        words = set().union(*texts)
        new = [word for word in words if word not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(words)
        self.update(zip(new, self.encode(new)))

    def of(self, words: list) -> list:
        """What became of each of ``words``, which are all different."""
        found = list(map(self.get, words))
        new = [k for k, f in enumerate(found) if f is None]
        if new:
            made = list(self.encode([words[k] for k in new]))
            if len(self) + len(new) > self.limit:
                self.clear()
            for k, ids in zip(new, made):
                found[k] = self[words[k]] = ids
        return found
