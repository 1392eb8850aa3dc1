"""The Merkle manifest against a plain recursive one, and rows altered on their way."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from podium.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [row[c] for c in manifest.COLUMNS]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hashed(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def roots(rows: list) -> tuple[dict, str]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))
    subs = {x: hashed([leaf(r) for r in sorted((r for r in rows if r["lang"] == x), key=order)]) for x in langs}
    return subs, hashed(list(subs.values()))


def test_roots_and_paths(spark, odd_docs):
    # Languages of 1, 2, 3 and more rows, an empty one and null.
    lang = F.expr("CASE WHEN doc_id < 1 THEN 'de' WHEN doc_id < 3 THEN 'é' WHEN doc_id < 6 THEN '' WHEN doc_id < 30 THEN NULL ELSE lang END")
    docs = odd_docs.withColumn("lang", lang)
    rows = docs.collect()
    subs, root = roots(rows)
    got = manifest.manifest(docs).collect()
    assert len(got) == len(rows) and {r["root"] for r in got} == {r["folded_root"] for r in got} == {root}
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    assert {r["subroot"] for r in got} == set(subs.values())


@pytest.mark.parametrize("n", [1, 2, 1025, 2049])
def test_trees_higher_than_one_round(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), *[F.lit(None).cast("string").alias(c) for c in ("source", "lang", "n_chars", "text")])
    _, root = roots(docs.collect())
    got = manifest.manifest(docs).agg(F.min("folded_root"), F.max("folded_root"), F.max("root"), F.count("*")).first()
    assert tuple(got) == (root, root, root, n)


def test_altered_rows_are_found(spark, odd_docs, no_docs):
    altered = F.when(F.col("doc_id") == 7, F.lit("another text")).otherwise(F.col("text"))
    got = manifest.manifest(odd_docs, {"text": altered}).filter("folded_root <> root").collect()
    assert [r["doc_id"] for r in got] == [7, 7]
    assert manifest.manifest(no_docs).count() == 0
