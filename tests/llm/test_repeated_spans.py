"""A frequent passage makes many rows, which a task passes on as they arise."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import zstandard

from podium.llm import repeated_spans

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int32()), ("anchor", pa.int64()), ("kind", pa.int32())]))


def test_strings_of_a_crowded_anchor_are_not_gathered(monkeypatch):
    monkeypatch.setattr(repeated_spans, "HELD_STRINGS", 1000)
    texts = [random.Random(k % 150).randbytes(1099) for k in range(300)]
    run = {"start": 0, "n": 1000, "anchor": 7, "kind": repeated_spans.CROWDED}
    packed = [zstandard.compress(t) for t in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(packed), pa.array([[run]] * 300, RUNS)], ["doc_id", "text", "runs"])
    tracemalloc.start()
    try:
        places, digests = 0, set()
        for route, mark, doc, start, n, raw in repeated_spans.pieces_of(iter([batch]), 100):
            assert (doc, start, n, raw) == (places // 1000, places % 1000, 1, None)
            places += 1
            if doc % 150 == 0:
                digests.add((route, mark))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert places == 300_000 and len(digests) == 1000
    assert peak < 5 << 20
