"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import numpy as np

from podium.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    first = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in first.items() if counts[x] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(spark, counts: dict[str, int]) -> dict[str, tuple]:
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    return {r["word"]: tuple(r)[1:] for r in spelling.variants(vocabulary).collect()}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    made = {"".join(rng.choices("abcdé", k=rng.randint(2, 6))): rng.choice([3, 3, 4, 7, 20, 50]) for _ in range(1500)}
    # Few words a task, so that many are looked up in boxes of other tasks.
    monkeypatch.setattr(spelling, "TASK_WORDS", 60)
    assert found(spark, made) == expected(made)


def test_odd_words(spark):
    made = {"x" * 3000: 3, "x" * 3001: 9, "ab": 5, "ba": 5, "a": 10, "ÿÿ": 4, "ÿß": 8, "lonely": 3}
    assert found(spark, made) == expected(made)
    assert found(spark, {"word": 1}) == {"word": (None, "word", 1, 0, None)}


def test_long_chains_reach_their_root(spark):
    chain = {"a" * k + "b" * (12 - k): 3 * 2**k for k in range(13)}
    got = found(spark, chain)
    assert {r[1] for r in got.values()} == {"a" * 12}


def test_words_of_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Été été ÉTÉ cafe-Cafe CAFE 1cafe"), (2, None), (3, ""), (3, "cafe")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.words(docs, 3, 2).collect()} == {("cafe", 5)}
    assert {tuple(r) for r in spelling.words(docs, 3, 1).collect()} == {("cafe", 5), ("Été", 1), ("été", 1), ("ÉtÉ", 1)}
    assert spelling.variants(spelling.words(odd_docs, 3, 1)).count() > 300
    assert spelling.variants(spelling.words(no_docs, 3, 1)).count() == 0


def test_boxes_never_hide_a_near_vector():
    rng = np.random.default_rng(1)
    held, asked = rng.integers(0, 3, (400, spelling.COUNTS)) * (rng.random(spelling.COUNTS) < 0.2), None
    asked = np.maximum(held[:200] + rng.integers(-1, 2, (200, spelling.COUNTS)) * (rng.random((200, spelling.COUNTS)) < 0.05), 0)
    for more, fewer in ((1, 1), (1, 0), (0, 1)):
        apart = held[None] - asked[:, None]
        want = {tuple(p) for p in np.argwhere((np.maximum(apart, 0).sum(2) <= more) & (np.maximum(-apart, 0).sum(2) <= fewer))}
        assert set(zip(*map(np.ndarray.tolist, spelling.near_vectors(asked, held, more, fewer)))) == want
