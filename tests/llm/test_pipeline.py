"""The pipeline loses no text but what a stage is meant to remove."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import exact_dedup, quality_rules, repeated_spans, simhash

SCHEMA = "doc_id long, text string"


def prose(seed: int, n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Made-up words with a few stop words between them."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of"]) if k % 9 == 0 else "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for k in range(n))


@pytest.mark.parametrize("stage", [exact_dedup.first_copies, simhash.one_per_group])
def test_texts_under_one_id_are_told_apart(spark, stage):
    a, b, c = (prose(k, 80) for k in range(3))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (3, None), (4, "")]
    kept = stage(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(1, a), (2, b), (0, c), (3, "")])


def test_stages_take_clashing_names_and_empty_tables(odd_docs, no_docs):
    all_good = lambda docs: quality_rules.keep_good(docs, rules=())
    for stage in (all_good, exact_dedup.first_copies, simhash.one_per_group, repeated_spans.shortened):
        assert stage(no_docs).count() == 0
        kept = stage(odd_docs)
        assert kept.columns == odd_docs.columns and kept.filter("name = 'n' AND row = 1 AND shard = 2").count() > 0


def test_cuts_leave_whole_characters(spark):
    # Cut after its first letter, the passage starts and ends with bytes that the letters around it share.
    shared = "".join(random.Random(0).choices("éèçêë漢汉", k=120))
    rows = [("a", "� first é" + shared + "é"), ("b", "xè" + shared + "ê � last"), ("c", None)]
    got = {r["doc_id"]: r["text"] for r in repeated_spans.shortened(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got["a"] == rows[0][1] and got["c"] == ""
    assert got["b"].startswith("x") and got["b"].endswith(" � last") and len(got["b"]) < 12


def test_text_ids_keep_their_own_order(spark):
    shared = prose(1, 60)
    rows = [("10", shared + " ten"), ("9", shared + " nine"), ("9", shared + " another nine")]
    got = sorted(map(tuple, repeated_spans.shortened(spark.createDataFrame(rows, "doc_id string, text string")).collect()))
    assert got[0] == ("10", shared + " ten") and [len(t) < 20 for _, t in got[1:]] == [True, True]


def test_other_scripts_and_capitals_pass_the_rules(spark):
    samples = [prose(1, 90, "абвгдежзиклмнопрст").replace("the", "и").replace("of", "не"), prose(2, 90).upper(), prose(3, 90), prose(4, 90).replace("the", "x").replace("of", "y")]
    kept = quality_rules.keep_good(spark.createDataFrame(list(enumerate(samples)), SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 2]


def test_every_document_reaches_its_end_or_a_rule(spark, tokenizer_dir):
    shared = prose(99, 70)
    texts = {k: prose(k, 100) for k in range(20)}
    texts |= {20: texts[3], 21: texts[4].replace(" ", "\n", 5), 22: "too short", 23: prose(23, 90) + " " + shared, 24: prose(24, 90) + " " + shared}
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).withColumn("n_chars", F.length("text")).repartition(4)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(texts) - set(kept[0]) == {22}
    assert set(kept[0]) - set(kept[1]) == {20, 21}
    assert set(kept[1]) == set(kept[2]) == set(kept[3])
    assert all(kept[3][k] == texts[k] for k in kept[3] if k != 24)
    assert kept[3][24].strip() == prose(24, 90)
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(kept[3])
