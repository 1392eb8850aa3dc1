"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie whose nodes know where matching goes on when no
longer token fits (the failure link) and how many tokens are complete by then.
Counting follows these links and never builds a token. A word that the
vocabulary can't spell counts as one unknown token.

Defined results: a null or blank text has no words and no tokens; repeated
rows are counted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from podium.llm.batches import WordCache, slices

WORD_START = "▁"
ROOT = 0


class LongestMatch:
    """Counts greedy longest-match tokens of words, each led by ``WORD_START``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        ends = {ROOT: False}
        for token in vocabulary:
            node = ROOT
            for c in token:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = True
        # Nodes in order of depth, so that every link leads to a finished node.
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [ROOT]
        while level:
            for parent in level:
                for c, node in self.next[parent].items():
                    if ends.get(node):
                        self.fail[node], self.popped[node] = ROOT, 1
                    else:
                        self.fail[node], self.popped[node] = self._resume(parent, c)
            level = [node for parent in level for node in self.next[parent].values()]

    def _resume(self, node: int, c: str) -> tuple[int | None, int]:
        """Where matching stands after ``c`` once the tokens before it are complete, and their number."""
        popped = self.popped[node]
        at = self.fail[node]
        while at is not None and c not in self.next[at]:
            popped += self.popped[at]
            at = self.fail[at]
        return (None, 0) if at is None else (self.next[at][c], popped)

    def count(self, word: str) -> int | None:
        """The number of tokens of a word, or None if it can't be spelled."""
        node, total = ROOT, 0
        for c in WORD_START + word:
            while c not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return None
            node = self.next[node][c]
        while node != ROOT:
            total += self.popped[node]
            node = self.fail[node]
            if node is None:
                return None
        return total


def piece_vocabulary(model_path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


@lru_cache(maxsize=2)
def word_counts(model_path: str) -> WordCache:
    """Token counts of words under a model's vocabulary."""
    match = LongestMatch(piece_vocabulary(model_path))
    return WordCache(lambda words: map(match.count, words))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``, the words counted as one unknown token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_counts(model_path)
        for batch in batches:
            for part in slices(batch):
                words = [(t or "").split() for t in part.column("text").to_pylist()]
                known.learn(words)
                counts = [[known[w] for w in ws] for ws in words]
                unknown = [c.count(None) for c in counts]
                totals = [sum(filter(None, c)) + u for c, u in zip(counts, unknown)]
                columns = [pa.array(c, pa.int64()) for c in ([len(w) for w in words], totals, unknown)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_tokens bigint, n_unknown bigint")
