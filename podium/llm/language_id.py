"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is trained by stochastic gradient descent in numpy on a bounded
sample of labelled documents. At prediction the embeddings and the linear layer
collapse into one table of class scores per hashed subword, so a text costs
a few table lookups per byte.

Defined results: a null text and a text without any letter give ``und`` with
score 0; repeated rows are predicted one by one; an empty table gives an empty
result; rows without a label are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.batches import slices, stretches, sums, text_bytes
from podium.llm.tables import even_sample

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 16
BLANK = 32
LETTER = regex.compile(r"\p{L}")
# Lower-case A-Z and turn white space into blanks.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9:14] = BLANK


def subwords(raw: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed bucket of the ``size`` bytes at each place, and whether they are a subword.

    A subword lies inside one word and may include the blank on either side;
    it never crosses from one text into the next.
    """
    text = FOLDED[raw].astype(np.uint32)
    n = max(0, len(text) - size + 1)
    h = np.full(n, size, np.uint32)
    inside = np.ones(n, bool)
    for k in range(size):
        h = (h ^ text[k : k + n]) * np.uint32(0x01000193)
        if 0 < k < size - 1:
            inside &= text[k : k + n] != BLANK
    h ^= h >> np.uint32(15)
    for k in range(1, size):
        edge = starts[1:-1] - k
        inside[edge[(edge >= 0) & (edge < n)]] = False
    pad = len(text) - n
    return np.pad(h & np.uint32((1 << BUCKET_BITS) - 1), (0, pad)), np.pad(inside, (0, pad))


@dataclass(frozen=True)
class LanguageModel:
    """Class scores per hashed subword, a softmax temperature and the rejection threshold."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of class probabilities per text."""
        total = np.zeros((len(starts) - 1, len(self.languages)))
        seen = np.zeros(len(starts) - 1)
        for part, inner, n in stretches(raw, starts, max(SUBWORD_BYTES) - 1):
            own = np.minimum(inner, n)
            for size in SUBWORD_BYTES:
                h, inside = subwords(part, inner, size)
                scores = self.table[h[:n]]
                scores[~inside[:n]] = 0
                total += sums(scores, own)
                seen += sums(inside[:n].astype(np.int64), own)
        return softmax((total / np.maximum(seen, 1)[:, None] + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 4, rate: float = 0.5, error: float = 0.01
) -> LanguageModel:
    """Learn from labelled texts.

    A fifth of them is set aside to calibrate: the temperature that fits
    their labels best, and the lowest score above which at most ``error`` of
    the predictions are wrong.
    """
    languages = sorted(set(labels)) or [UNDETERMINED]
    rng = np.random.default_rng(0)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    linear, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    bags = []
    for text in texts:
        raw, starts = text_bytes(pa.array([text], pa.string()))
        parts = [subwords(raw, starts, size) for size in SUBWORD_BYTES]
        ids, counts = np.unique(np.concatenate([h[inside] for h, inside in parts]), return_counts=True)
        bags.append((ids, counts / max(1, counts.sum())))
    targets = np.array([languages.index(x) for x in labels], int)
    order = rng.permutation(len(texts))
    aside, learned = order[: len(order) // 5], order[len(order) // 5 :]
    steps = max(1, epochs * len(learned))
    for step in range(epochs * len(learned)):
        k = learned[rng.integers(len(learned))]
        ids, weights = bags[k]
        mean = weights @ table[ids]
        slope = softmax(mean @ linear + bias)
        slope[targets[k]] -= 1
        pace = rate * (1 - step / steps)
        back = linear @ slope
        linear -= pace * np.outer(mean, slope)
        bias -= 0.1 * pace * slope
        # A subword's share of the mean is small; scaling by the bag keeps its step useful.
        table[ids] -= pace * np.minimum(1, weights * len(ids))[:, None] * back
    logits = np.array([w @ table[i] @ linear + bias for i, w in (bags[k] for k in aside)]).reshape(-1, len(languages))
    temperature, reject = 1.0, 0.0
    if len(aside):
        rows = np.arange(len(aside))
        loss = lambda t: -np.log(softmax(logits / t)[rows, targets[aside]] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        p = softmax(logits / temperature)
        best = np.argsort(-p.max(axis=1), kind="stable")
        wrong = np.cumsum(p.argmax(axis=1)[best] != targets[aside][best]) / (rows + 1)
        fine = np.flatnonzero(wrong <= error)
        reject = float(p.max(axis=1)[best[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, (table @ linear).astype(np.float32), bias, float(temperature), reject)


def fit(docs: DataFrame, learnable: Column, sample_rows: int = 4000, longest: int = 50_000) -> LanguageModel:
    """Train on at most ``sample_rows`` labelled documents of up to ``longest`` characters each, with every language among them."""
    known = docs.filter(learnable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest))
    rows = even_sample(known.select("doc_id", "text", "lang"), "lang", sample_rows).orderBy("doc_id", "lang", "text").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected``: the score is too low to rely on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                p = m.probabilities(*text_bytes(texts))
                best, score = p.argmax(axis=1), p.max(axis=1)
                # Few texts lack a letter that Arrow knows; only they are decoded.
                blank = ~pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                blank[blank] = [t is None or not LETTER.search(t) for t in texts.filter(pa.array(blank)).to_pylist()]
                best[blank], score[blank] = len(m.languages), 0.0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(score < m.reject_below)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
