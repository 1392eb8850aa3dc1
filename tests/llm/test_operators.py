"""Every corpus operator against a brute-force version, the library it follows, or held-out labels."""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

import corpus_pipeline
from podium.llm import exact_dedup, language_id, packing, pieces, quality_model, quality_rules, repeated_spans, sharding, simhash, token_counts
from podium.llm.batches import stretches, text_bytes
from podium.llm.components import components
from podium.llm.suffixes import contains, shares_prefix, suffix_array
from podium.llm.tables import fold

# Lengths that fill three sequences to the last place.
EXACT_FIT = (2500, 1500, 1450, 1400, 1396, 1300, 1146, 1000, 596)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_quality_measures(odd_docs):
    want = Counter()
    for i, t in texts(odd_docs):
        words = WORD.findall(t or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", t or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = quality_rules.judge(odd_docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == want


def test_quality_filter_keeps_columns_and_good_rows(odd_docs):
    kept = quality_rules.keep_good(odd_docs, rules=())
    assert kept.columns == odd_docs.columns
    assert kept.count() == quality_rules.judge(odd_docs, rules=()).filter("kept").count() > 0


def test_exact_copies(odd_docs):
    groups = defaultdict(list)
    for i, t in texts(odd_docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = Counter()
    for t, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, first, len(ids), hashlib.sha256(t.encode()).hexdigest()] += 1
    got = exact_dedup.copies(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_near_duplicates(odd_docs):
    def bits(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = [(i, bits(t)) for i, t in texts(odd_docs)]
    label = list(range(len(docs)))
    for a, (_, x) in enumerate(docs):
        for b, (_, y) in enumerate(docs[:a]):
            if (x ^ y).bit_count() <= 3:
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    first = {v: min((i for (i, _), w in zip(docs, label) if w == v and i is not None), default=None) for v in set(label)}
    want = Counter((i, f"{x:016x}", first[v]) for (i, x), v in zip(docs, label))
    assert Counter(map(tuple, simhash.near_duplicates(odd_docs).collect())) == want


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    bits = np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(1 << 40), base ^ np.uint64(0b1101 << 9), base ^ np.uint64(31)])
    want = [np.flatnonzero(np.bitwise_count(bits ^ b) <= radius).tolist() for b in bits]
    assert [p.tolist() for _, p in simhash.near(bits, radius)] == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def brute_repeats(docs, length):
    seen, done = {}, {}
    for i, t in sorted({(i, t) for i, t in docs if i is not None}, key=lambda d: d[0]):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - length + 1):
            if seen.setdefault(raw[p : p + length], (i, p)) != (i, p):
                gone[p : p + length] = True
        done[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return done


@pytest.mark.parametrize("many", [10_000, 2])
def test_repeated_spans(odd_docs, monkeypatch, many):
    monkeypatch.setattr(repeated_spans, "MANY", many)
    docs = texts(odd_docs)
    want = brute_repeats(docs, 100) | {None: next(t for i, t in docs if i is None).encode()}
    rows = repeated_spans.without_repeats(odd_docs).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert bytes(r.kept) == want[r.document.doc_id]
        assert r.n_removed == r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_suffix_array():
    rng = np.random.default_rng(0)
    for size, letters in ((1, 2), (300, 2), (3000, 4)):
        text = rng.integers(97, 97 + letters, size).astype(np.uint8)
        text[size // 2 : size // 2 + size // 5] = text[: size // 5]
        raw = text.tobytes()
        order = suffix_array(text, 100)
        assert [raw[i : i + 100] for i in order] == sorted(raw[i : i + 100] for i in range(size))
        pairs = zip(order, order[1:])
        want = [False] + [raw[a : a + 100] == raw[b : b + 100] and max(a, b) + 100 <= size for a, b in pairs]
        assert shares_prefix(text, order, 100).tolist() == want


@pytest.mark.parametrize("length", [5, 8, 20])
def test_strings_found_in_a_suffix_array(length):
    rng = np.random.default_rng(length)
    text, other = (rng.choice([0, 97, 98, 255], n).astype(np.uint8) for n in (4000, 900))
    other[300:400] = text[-100:]
    order = suffix_array(text, length)
    order = order[order <= len(text) - length]
    at = np.arange(len(other) - length + 1)
    want = [other[i : i + length].tobytes() in text.tobytes() for i in at]
    assert contains(text, order, other, at, length).tolist() == want and 0 < sum(want) < len(at)
    assert not contains(text, order[:0], other, at, length).any()


def test_strings_of_one_anchor_in_many_shards(spark, monkeypatch):
    """All pieces share one route, as if their hashes were equal; only equal bytes count as repeats."""
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 700)
    rng = np.random.default_rng(3)
    pieces = [(7, None, doc, 10, 41, rng.integers(97, 123, 140).astype(np.uint8).tobytes()) for doc in range(30)]
    schema = "route long, mark long, doc_id long, start long, n int, raw binary"
    assert all(r.n == 0 for r in repeated_spans.resolved(spark.createDataFrame(pieces, schema), 100).collect())
    pieces.append((7, None, 30, 0, 21, pieces[2][5][15:135]))
    got = repeated_spans.resolved(spark.createDataFrame(pieces, schema), 100).collect()
    assert {(r.doc_id, r.start + k) for r in got for k in range(r.n)} == {(30, k) for k in range(21)}


def test_packing(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tool = tokenizers.Tokenizer.from_file(path)
    want = Counter()
    for i, t in texts(odd_docs):
        ids = np.array([*tool.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), 4096)):
            want[i, k, at, ids[at : at + 4096].tobytes()] += 1
    rows = packing.packed(odd_docs, path).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)


@pytest.mark.parametrize("counts, best", [({}, 0), ({5: 3}, 1), ({4096: 7, 1: 1}, 8), ({2049: 5, 2047: 3, 1: 2}, 5), ({1: 5000}, 2), (dict.fromkeys(EXACT_FIT, 1), 3), (dict.fromkeys(EXACT_FIT, 50), 150)])
def test_packing_plan(counts, best):
    used = Counter()
    plan = packing.plan(counts)
    for filling, times in plan:
        assert sum(length * n for length, n in filling) <= 4096
        used.update({length: n * times for length, n in filling})
    assert used == Counter(counts) and sum(times for _, times in plan) == best


def test_plan_without_short_pieces():
    # Taking triples of the shorter pieces first and then pairs needs 1181 sequences.
    rng = random.Random(2)
    assert sum(times for _, times in packing.plan(Counter(rng.randint(1000, 2100) for _ in range(3000)))) <= 1181


def test_ids_of_odd_texts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tool, rng = tokenizers.Tokenizer.from_file(path), random.Random(4)
    samples = ["", " ", "<|endoftext|> x", "it's 123 a-b", *("".join(rng.choices("aB1 \n\t\x1c\x85\u3000é漢'-<|>_́ßİ", k=rng.randint(0, 20))) for _ in range(2000))]
    ids, starts = packing.token_ids(*text_bytes(pa.array(samples)), packing.word_ids(path))
    for text, a, b in zip(samples, starts, starts[1:]):
        assert ids[a:b].tolist() == [*tool.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_fillings_are_all_that_none_dominates():
    counts, room = {9: 1, 7: 2, 5: 1, 4: 2, 3: 1, 2: 1}, 14
    every = [tuple((k, n) for k, n in zip(counts, ns) if n) for ns in itertools.product(*(range(n + 1) for n in counts.values()))]
    fits = [f for f in every if sum(k * n for k, n in f) <= room]

    def stands_in(f):
        pieces, slack = [k for k, n in f for _ in range(n)], room - sum(k * n for k, n in f)
        spare = [k for k, n in counts.items() if n > dict(f).get(k, 0)]
        sums = {(sum(c), max(c, default=0)) for size in range(len(pieces) + 1) for c in itertools.combinations(pieces, size)}
        return any(total <= x <= total + slack and longest < x for x in spare for total, longest in sums)

    assert sorted(packing.fillings(room, counts, 10_000)) == sorted(f for f in fits if not stands_in(f))


def test_shards(odd_docs):
    rows = sharding.assigned(odd_docs, shards=4).collect()
    assert len(rows) == odd_docs.count()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(4))
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    groups = defaultdict(set)
    for r in rows:
        groups[r.text_crc32, r.size].add(r.shard)
    assert all(len(g) == 1 for g in groups.values())


def test_shards_when_every_text_has_copies(spark):
    texts = [f"text {k}" for k in range(90) for _ in range(2 + k % 4)] + ["common"] * 150
    rows = sharding.assigned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 4
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert sum(len(p) - 1 for p in places.values()) < 4


def test_shards_cut_few_texts_and_only_where_room_is_short(spark):
    rng = random.Random(3)
    for singles, most_cuts in ((0, 4), (400, 0)):
        texts = [f"text {k}" for k in range(120) for _ in range(rng.randint(2, 9))] + [f"single {k}" for k in range(singles)]
        rows = sharding.assigned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), shards=5).collect()
        sizes = Counter(r.shard for r in rows)
        assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
        assert len({(texts[r.doc_id], r.shard) for r in rows}) - len(set(texts)) <= most_cuts


def test_surplus_fills_the_rooms_in_turn(spark):
    homes = spark.createDataFrame([("a", 7, 0, 0), ("b", 3, 0, 1), ("c", 3, 1, 2), ("d", 2, 2, 3)], "group string, members long, shard int, row long")
    got = {(r.group, r.shard): r.n for r in sharding.evened(homes, [5, 5, 5]).collect()}
    assert got == {("b", 0): 3, ("a", 0): 2, ("a", 1): 2, ("a", 2): 3, ("c", 1): 3, ("d", 2): 2}


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nmt_nfkc_cf"])
def test_pieces_equal_the_library(tmp_path, tokenizer_dir, rule):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    proto = model_format.ModelProto.FromString(open(path, "rb").read())
    if rule != "identity":
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        proto.normalizer_spec.precompiled_charsmap = model_format.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
    changed = tmp_path / "changed.model"
    changed.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(changed))
    samples = ["", " ", "a  b ", "ﬁne ① ＡＢＣ   x", "Ünïcode 漢字 😀", "é\ttab\nline", "<s> </s> ▁x", "plain words only"]
    for text, e in zip(samples, pieces.PieceEncoder(str(changed)).encode(samples)):
        assert e.ids.tolist() == library.encode(text, add_eos=True)
        assert (e.starts <= e.ends).all() and (np.diff(e.starts) >= 0).all() and e.ends.max() <= len(text.encode())
        if rule == "identity":
            assert b"".join(text.encode()[a:b] for a, b in zip(e.starts, e.ends)) == text.encode()


def test_pieces_round_trip(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    want = Counter((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts(odd_docs))
    assert Counter((r.doc_id, r.decoded_sha256) for r in pieces.round_trip(odd_docs, path).collect()) == want
    assert pieces.encode(odd_docs, path).filter(F.size("ids") == F.size("ends")).count() == odd_docs.count()


def test_token_counts_equal_word_pieces(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    names = [("" if t[0] == "▁" else "##") + t for t in token_counts.piece_vocabulary(path)]
    model = tokenizers.models.WordPiece({t: k for k, t in enumerate([*names, "[UNK]"])}, unk_token="[UNK]", max_input_chars_per_word=10**6)
    want = Counter((i, sum(len(model.tokenize("▁" + w)) for w in (t or "").split())) for i, t in texts(odd_docs))
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(odd_docs, path).collect()) == want


def test_languages_of_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(docs, fold("doc_id", 3) != 1)
    rows = language_id.predict(docs, model).join(docs, "doc_id").filter(fold("doc_id", 3) == 1).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    for (_, t), r in zip(texts(odd_docs), language_id.predict(odd_docs, model).collect()):
        assert (r.lang_pred == "und") == (not t or t.isspace()) and 0 <= r.score <= 1


def test_a_rare_language_is_learned(spark):
    rows = [(k, f"common words {k}", "en") for k in range(6000)] + [(6000 + k, f"λόγια σπάνια {k}", "el") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit(docs, F.lit(True), sample_rows=100).languages == ["el", "en"]


def test_quality_of_held_out_documents(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit(docs, labels, fold("doc_id", 4) != 2)
    rows = quality_model.score(docs, model).join(labels, "doc_id").filter(fold("doc_id", 4) == 2).select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows)
    assert quality_model.score(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()


def test_different_words_are_told_apart_by_all_bytes():
    samples = ["international internet internal", "the cat the dog the end", "привет приветы приз", " ", "", "a\nb a"]
    joined = [t.encode() for t in samples]
    features, _ = quality_model.passages(np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)]))
    assert features[:, -1].tolist() == [len(set(t.split())) / max(1, len(t.split())) for t in samples]


def test_attention_slopes_match_differences():
    rng = np.random.default_rng(1)
    model = quality_model.train(["one two", "### $$$ %%%", "more words here " * 60], [1, 0, 1], hidden=3, steps=5)
    x, first, y = rng.normal(size=(6, 11)), np.array([0, 1, 4, 6]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, first)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, slope in model.slopes(x, first, y)[0].items():
        weight = model.weights[name] = np.array(model.weights[name], float)
        at = (0,) * weight.ndim
        before = weight[at]
        weight[at] = before + 1e-5
        up = loss()
        weight[at] = before - 1e-5
        assert np.isclose((up - loss()) / 2e-5, np.asarray(slope)[at], atol=1e-6), name
        weight[at] = before


def test_good_and_bad_words_in_equal_punctuation_are_told_apart():
    # Made-up words: both kinds of text have the same lengths, marks and share of different words.
    rng = random.Random(6)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200)] for _ in range(2)]
    samples = [(" ".join(rng.sample(words[k % 2], 80)) + ".", k % 2) for k in range(600)]
    model = quality_model.train([t for t, _ in samples[:400]], [y for _, y in samples[:400]], steps=200)
    p, _ = model.scores(*text_bytes(pa.array([t for t, _ in samples[400:]])))
    assert ((p >= 0.5) == [y for _, y in samples[400:]]).mean() > 0.98


def test_long_texts_are_classified_in_bounded_memory():
    text = "plain words and some letters " * 400
    raw, starts = text_bytes(pa.array([text]))
    language = language_id.train([text, "λόγια άλλα"] * 20, ["en", "el"] * 20)
    quality = quality_model.train([text, "### $$$ %%%"], [1, 0], steps=20)
    whole = language.probabilities(raw, starts), quality.scores(raw, starts)[0]
    long_raw, long_starts = text_bytes(pa.array([text * 3000]))
    tracemalloc.start()
    long = language.probabilities(long_raw, long_starts), quality.scores(long_raw, long_starts)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(long_raw) > 30_000_000 and peak < 400_000_000
    assert np.allclose(long[0], whole[0], atol=1e-3) and np.allclose(long[1], whole[1], atol=1e-2)


@pytest.mark.parametrize("step", [7, 100])
def test_stretches_give_the_same_languages(monkeypatch, step):
    samples = ["plain words and more of them", "", "é漢字 λόγια", "x", "a b c d e f g h"]
    model = language_id.train(["plain words", "λόγια άλλα"] * 20, ["en", "el"] * 20)
    whole = model.probabilities(*text_bytes(pa.array(samples)))
    monkeypatch.setattr(language_id, "stretches", functools.partial(stretches, step=step))
    assert np.allclose(model.probabilities(*text_bytes(pa.array(samples))), whole, atol=1e-6)


def test_empty_tables(no_docs, tokenizer_dir):
    model_path, words = os.path.join(tokenizer_dir, "piece_bpe_32k.model"), os.path.join(tokenizer_dir, "word_bpe_49k.json")
    results = [
        quality_rules.judge(no_docs), exact_dedup.copies(no_docs), simhash.near_duplicates(no_docs), repeated_spans.without_repeats(no_docs),
        packing.packed(no_docs, words), sharding.assigned(no_docs), pieces.round_trip(no_docs, model_path), token_counts.count_tokens(no_docs, model_path),
        language_id.predict(no_docs, language_id.fit(no_docs, F.lit(True))),
        quality_model.score(no_docs, quality_model.fit(no_docs, no_docs.selectExpr("doc_id", "1 quality"), F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, sf0001, odd_docs, tmp_path):
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = start = real.unionByName(odd_docs.select(real.columns))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, "")
        kept.write.parquet(str(tmp_path / str(k)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(k)))
        if stage is not corpus_pipeline.pack:
            assert docs.columns == start.columns and 0 < docs.count() <= before.count()
    assert docs.count() > 0
