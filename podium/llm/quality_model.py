"""Document quality by attention over passages, learned from document labels alone.

A document is a bag of passages. Each passage is encoded from the learned
vectors of its subwords and from its make-up (kinds of characters, word length,
share of different words), gated attention weighs the passages, and a logistic
layer scores the weighted sum. Only the document's label is known in training;
the attention finds the passages that explain it. All weights, vectors included,
are learned together by gradient descent in numpy on a bounded sample.

Defined results: a null or empty text is one empty passage and gets a score
like any other; repeated rows are scored one by one; an empty table gives an
empty result; a model fitted without any label scores 0.5. Very long texts are read in
stretches, and the sums over their passages add up, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.batches import slices, stretches, sums, text_bytes
from podium.llm.language_id import subwords
from podium.llm.tables import bounded_sample

PASSAGE_BYTES = 512
SUBWORD_BYTES = 4
# Hashed subwords with a vector of their own; the row after them stays zero and stands for places without a subword.
BUCKETS = 1 << 14
# Kinds of bytes: lower case, capitals, digits, blanks, line ends, symbols, marks, other punctuation, non-ASCII.
KINDS = 9
KIND = np.full(256, 7, np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 8
KIND[[9, 11, 12, 13, 32]], KIND[10] = 3, 4
KIND[np.frombuffer(b"#*$%&|<>", np.uint8)], KIND[np.frombuffer(b"!?", np.uint8)] = 5, 6


def word_hashes(raw: np.ndarray, gap: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A polynomial hash over all bytes of each word; ``gap`` marks the bytes between words."""
    spans = np.diff(np.append(begins, len(raw)))
    if not len(spans):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(spans.max(), 0x100000001B3, np.uint64))
    terms = powers[np.arange(begins[0], len(raw)) - np.repeat(begins, spans)]
    terms *= np.where(gap, 0, raw.astype(np.uint16) + 1)[begins[0] :].astype(np.uint64)
    return np.add.reduceat(terms, begins - begins[0])


def passages(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the first passage of each document (plus the end).

    The features are the shares of each kind of byte, the words per byte and
    the share of different words, told apart by all their bytes.
    """
    sizes = np.diff(starts)
    n = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(len(raw)) - np.repeat(starts[:-1], sizes)
    owner = np.repeat(first[:-1], sizes) + place // PASSAGE_BYTES
    kind = KIND[raw]
    shares = np.bincount(owner * KINDS + kind, minlength=first[-1] * KINDS).reshape(-1, KINDS)
    length = np.maximum(1, shares.sum(axis=1))
    gap = (kind == 3) | (kind == 4)
    begins = np.flatnonzero(~gap & (np.append(True, gap[:-1]) | (place == 0)))
    mixed = (word_hashes(raw, gap, begins) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    words = np.bincount(owner[begins], minlength=first[-1])
    different = np.bincount((np.unique(owner[begins].astype(np.uint64) << np.uint64(32) | mixed) >> np.uint64(32)).astype(int), minlength=first[-1])
    return np.column_stack([shares / length[:, None], words / length, different / np.maximum(1, words)]), first


def passage_subwords(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the subword at each place, and where each passage of ``passages`` starts (plus the end)."""
    h, inside = subwords(raw, starts, SUBWORD_BYTES)
    n = np.maximum(1, -(-np.diff(starts) // PASSAGE_BYTES))
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.where(inside, h % BUCKETS, BUCKETS).astype(np.int32), np.append(np.repeat(starts[:-1], n) + place * PASSAGE_BYTES, starts[-1])


def mean_vectors(vectors: np.ndarray, ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The mean vector of the subwords of each passage."""
    return sums(vectors[ids], edges) / np.maximum(1, sums((ids < BUCKETS).astype(np.int64), edges))[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scoring layer."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    vectors: np.ndarray

    def attend(self, x: np.ndarray, meaning: np.ndarray | float) -> dict[str, np.ndarray]:
        """Encode passages from features ``x`` and mean vectors ``meaning``; ``e`` is their attention before it is shared out."""
        w = self.weights
        x = (x - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_bias"] + meaning)
        view, gate = np.tanh(h @ w["view"]), sigmoid(h @ w["gate"])
        # The weight vector is small, so the exponentials need no shift to stay finite.
        return {"x": x, "h": h, "view": view, "gate": gate, "e": np.exp(np.clip((view * gate) @ w["attend"], -30, 30))}

    def judge(self, z: np.ndarray) -> np.ndarray:
        """Scores of documents from their weighted passages."""
        return sigmoid(z @ self.weights["score"] + self.weights["score_bias"])

    def forward(self, x: np.ndarray, first: np.ndarray, meaning: np.ndarray | float = 0.0) -> dict[str, np.ndarray]:
        """Every step from passages to document scores; ``first`` marks the passages of each document."""
        f, owner = self.attend(x, meaning), np.repeat(np.arange(len(first) - 1), np.diff(first))
        a = f["e"] / sums(f["e"], first)[owner]
        z = sums(a[:, None] * f["h"], first)
        return f | {"owner": owner, "a": a, "z": z, "p": self.judge(z)}

    def scores(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and largest attention weight of each text, for texts of one stretch or a single longer text."""
        total, mass, top = 0.0, 0.0, 0.0
        for part, inner, _ in stretches(raw, starts):
            x, first = passages(part, inner)
            f = self.attend(x, mean_vectors(self.vectors, *passage_subwords(part, inner)))
            total, mass = total + sums(f["e"][:, None] * f["h"], first), mass + sums(f["e"], first)
            top = np.maximum(top, np.maximum.reduceat(f["e"], first[:-1]))
        return self.judge(total / mass[:, None]), top / mass

    def slopes(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, meaning: np.ndarray | float = 0.0) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradient of the mean cross-entropy with respect to every weight, and to ``meaning``."""
        w, f = self.weights, self.forward(x, first, meaning)
        owner, h, view, gate, a = (f[k] for k in ("owner", "h", "view", "gate", "a"))
        ds = (f["p"] - labels) / len(labels)
        dz = (ds[:, None] * w["score"])[owner]
        pull = (dz * h).sum(axis=1)
        de = a * (pull - sums(a * pull, first)[owner])
        dview = de[:, None] * w["attend"] * gate * (1 - view**2)
        dgate = de[:, None] * w["attend"] * view * gate * (1 - gate)
        dh = (a[:, None] * dz + dview @ w["view"].T + dgate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": f["x"].T @ dh, "encode_bias": dh.sum(axis=0), "view": h.T @ dview, "gate": h.T @ dgate,
            "attend": (view * gate).T @ de, "score": f["z"].T @ ds, "score_bias": ds.sum(),
        }, dh


class Adam:
    """Steps of gradient descent scaled by running means of each weight's slopes."""

    def __init__(self, rate: float) -> None:
        self.rate, self.seen = rate, {}

    def step(self, name: str, weight: np.ndarray, slope: np.ndarray) -> np.ndarray:
        t, m, v = self.seen.get(name, (0, 0.0, 0.0))
        t, m, v = t + 1, 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        self.seen[name] = t, m, v
        return weight - self.rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)


def train(texts: list[str], labels: list[int], hidden: int = 16, steps: int = 600, rate: float = 0.01, batch: int = 64) -> AttentionModel:
    """Fit to documents labelled 0 or 1, ``batch`` of them in each step; without any, the scores stay at 0.5."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(texts))
    raw, starts = text_bytes(pa.array([texts[k] for k in order], pa.string()))
    x, first = passages(raw, starts)
    ids, edges = passage_subwords(raw, starts)
    shapes = {"encode": (x.shape[1], hidden), "encode_bias": (hidden,), "view": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,)}
    weights = {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()} | {"score": np.zeros(hidden), "score_bias": np.zeros(())}
    vectors = np.zeros((BUCKETS + 1, hidden), np.float32)
    if not texts:
        return AttentionModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), weights, vectors)
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights, vectors)
    y, adam = np.array(labels, float)[order], Adam(rate)
    for t in range(steps):
        a = t * batch % len(texts)
        b = min(a + batch, len(texts))
        p, q = first[a], first[b]
        own, bounds = ids[starts[a] : starts[b]], edges[p : q + 1] - starts[a]
        slopes, pull = model.slopes(x[p:q], first[a : b + 1] - p, y[a:b], mean_vectors(model.vectors, own, bounds))
        for k, slope in slopes.items():
            weights[k] = adam.step(k, weights[k], slope)
        # Each subword has an equal share in its passage's mean.
        share = pull / np.maximum(1, sums((own < BUCKETS).astype(np.int64), bounds))[:, None]
        owner = np.repeat(np.arange(q - p), np.diff(bounds))
        slope = np.column_stack([np.bincount(own, column[owner], BUCKETS + 1) for column in share.T])
        slope[BUCKETS] = 0
        model.vectors = adam.step("vectors", model.vectors, slope).astype(np.float32)
    return model


def fit(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = 3000, longest: int = 50_000) -> AttentionModel:
    """Train on at most ``sample_rows`` labelled documents of up to ``longest`` characters each."""
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = (
        bounded_sample(
            docs.select("doc_id", "text").filter(learnable & F.col("text").isNotNull() & (F.length("text") <= longest)).join(known, "doc_id"),
            "doc_id", sample_rows,
        ).orderBy("doc_id").collect()
    )
    return train([r.text for r in rows], [r.quality for r in rows])


def score(docs: DataFrame, model: AttentionModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from ``threshold`` on) and ``focus``, the largest attention weight of a passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p, focus = shared.value.scores(*text_bytes(part.column("text")))
                columns = [pa.array(p), pa.array((p >= threshold).astype(np.int32)), pa.array(focus)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "score", "predicted", "focus"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int, focus double")
