"""SentencePiece encoding that keeps, for every piece, its byte span in the original text.

A text is normalised by longest-prefix replacement through the model's
compiled character map while the source of every normalised byte is recorded.
The normalised text is cut where no piece can reach across, each stretch is
encoded once and remembered, and piece lengths are projected back through the
recorded sources.

Defined results: a null text counts as empty; an empty text has the end id
alone; repeated rows are encoded one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from podium.llm.batches import WordCache, slices

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WHOLE = re.compile(r"(?s).+")


class CharacterMap:
    """Longest-prefix replacement read from a model's compiled map.

    The map is a byte trie in one array of 32-bit units followed by the
    replacements, each ended by a zero byte. A unit holds a label in its low
    byte, a leaf flag in bit 8, and from bit 10 on the way to its children,
    shifted by 8 more bits when bit 9 is set.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""
        found, node = None, self._children(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found:
            length, start = found
            return length, self.replacements[start : self.replacements.index(b"\0", start)]
        return None

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))


@dataclass
class Encoded:
    """Ids of one text with the original byte span behind each of them."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    decimal: bytes


class PieceEncoder:
    """Encodes texts with one SentencePiece model file."""

    def __init__(self, path: str) -> None:
        proto = model_format.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark word starts are supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Stretches are already normalised, so the model that cuts them must leave them alone.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = [1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces]
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.stretch = WHOLE if crossing else STRETCH
        self.known = WordCache(self._cut)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised UTF-8 bytes, and for each of them (and the end) its place in the original bytes."""
        raw = text.encode()
        data, source = (raw, np.arange(len(raw) + 1)) if self.map is None else self._mapped(raw)
        if self.squeeze:
            data, source = self._squeezed(data, source)
        if not data:
            return b"", source[-1:]
        if self.prefix:
            data, source = b" " + data, np.concatenate([source[:1], source])
        widths = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
        return data.replace(b" ", SPACE.encode()), np.append(np.repeat(source[:-1], widths), source[-1])

    def _mapped(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        out, places, at = [], [], 0
        while at < len(raw):
            length, new = self.map.longest(raw, at) or (1, None)
            if new is None:
                while at + length < len(raw) and raw[at + length] & 0xC0 == 0x80:
                    length += 1
                new = raw[at : at + length]
                places.append(np.arange(at, at + length))
            else:
                places.append(np.full(len(new), at))
            out.append(new)
            at += length
        return b"".join(out), np.concatenate([*places, [len(raw)]]).astype(np.int64)

    @staticmethod
    def _squeezed(data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Drop blanks at both ends and all but the first of a run."""
        blank = np.frombuffer(data, np.uint8) == 32
        keep = ~(blank & np.append(True, blank[:-1]))
        inner = np.flatnonzero(~blank)
        keep[inner[-1] + 1 if len(inner) else 0 :] = False
        end = source[inner[-1] + 1] if len(inner) else source[-1]
        return np.frombuffer(data, np.uint8)[keep].tobytes(), np.append(source[:-1][keep], end)

    def _cut(self, stretches: list[str]) -> Iterator[tuple[bytes, bytes, bytes]]:
        unknown = self.cutter.unk_id()
        for stretch, ids in zip(stretches, self.cutter.encode(stretches, num_threads=1)):
            lengths = [self.lengths[i] for i in ids]
            if unknown in ids:
                pieces = self.cutter.encode(stretch, out_type="immutable_proto").pieces
                lengths = [self.lengths[p.id] if p.id != unknown else len(p.surface.encode()) for p in pieces]
            yield np.array(ids, np.int32).tobytes(), np.array(lengths, np.int32).tobytes(), b" ".join(b"%d" % i for i in ids)

    def encode(self, texts: list[str]) -> Iterator[Encoded]:
        """Ids with an end id, which covers nothing, and their spans."""
        normal = [self.normalise(t) for t in texts]
        stretches = [self.stretch.findall(data.decode()) for data, _ in normal]
        self.known.learn(stretches)
        end = self.library.eos_id()
        for (_, source), parts in zip(normal, stretches):
            found = [self.known[x] for x in parts]
            ids = np.frombuffer(b"".join([x[0] for x in found]), np.int32)
            places = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join([x[1] for x in found]), np.int32), dtype=np.int64)])
            last = source[-1:]
            yield Encoded(
                np.append(ids, np.int32(end)),
                np.concatenate([source[places[:-1]], last]),
                np.concatenate([source[places[1:]], last]),
                b" ".join([*[x[2] for x in found], b"%d" % end]),
            )


@lru_cache(maxsize=2)
def encoder(model_path: str) -> PieceEncoder:
    """The encoder of a model file, kept for the tasks that follow in this process."""
    return PieceEncoder(model_path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` with arrays: the ids, and the start and end byte of each in the original text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                done = list(encoder(model_path).encode([t or "" for t in part.column("text").to_pylist()]))
                lists = [pa.array([list(getattr(e, k)) for e in done], pa.list_(t)) for k, t in (("ids", pa.int32()), ("starts", pa.int64()), ("ends", pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, starts array<bigint>, ends array<bigint>")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text and report digests instead of the ids themselves.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    blanks), ``decoded_sha256`` and ``longest_span``, the most original bytes
    behind one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model_path)
        for batch in batches:
            for part in slices(batch):
                rows = [
                    (
                        len(e.ids),
                        hashlib.sha256(e.decimal).hexdigest(),
                        hashlib.sha256(tool.library.decode(e.ids.tolist()).encode()).hexdigest(),
                        int((e.ends - e.starts).max()),
                    )
                    for e in tool.encode([t or "" for t in part.column("text").to_pylist()])
                ]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "longest_span"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, longest_span bigint"
    )
