"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding starts from single characters and keeps an agenda of adjacent pairs that
together form a piece. The pair with the highest score is merged first, the leftmost of
equal ones, and its new neighbours join the agenda. Characters left over that are no
piece are written as their bytes. Every segment that a worker encodes for the first time
is checked against the sentencepiece library, whose ids count where they differ.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from actseq.llm.segments import SegmentEncoder

#: The character that stands for a blank.
BLANK = "▁"
#: Ways to cut a text, finest first: words apart from marks, or only at blanks and line ends.
#: Underscores and raised digits go with the marks, as vocabularies join them to these.
_SEGMENTS = (
    re.compile(f"{BLANK}*[^\\W_¹²³]+|{BLANK}*(?:[^\\w{BLANK}\n]|[_¹²³])+|{BLANK}+|\n"),
    re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n"),
)


class MergeEncoder:
    """The agenda over one vocabulary."""

    def __init__(self, model: Any):
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.cost = {model.id_to_piece(i): -model.get_score(i) for i in plain if not model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        # Cutting where no piece reaches across leaves the merges as they are.
        self.segment = next((s for s in _SEGMENTS if all(map(s.fullmatch, self.cost))), None)
        if len(self.bytes) < 256 or not self.segment:
            raise ValueError("the vocabulary must have all bytes and no pieces that span words or lines")

    def __call__(self, text: str) -> list[int]:
        cost, symbols = self.cost, list(text)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [
            (cost[pair], i, i + 1, pair) for i in range(len(symbols) - 1) if (pair := symbols[i] + symbols[i + 1]) in cost
        ]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            after[right] = -1
            if end < len(symbols):
                before[end] = left
                if (pair_ := pair + symbols[end]) in cost:
                    heappush(agenda, (cost[pair_], left, end, pair_))
            if (start := before[left]) >= 0 and (pair_ := symbols[start] + pair) in cost:
                heappush(agenda, (cost[pair_], start, left, pair_))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found


@lru_cache(maxsize=4)
def _loaded(path: str) -> tuple[Any, SegmentEncoder]:
    """The model and its encoder, kept by each worker between tasks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    merge = MergeEncoder(model)

    def encode(segment: str) -> list[int]:
        # The library puts a blank before each text. It is cut off again together with a line
        # end, a byte that nothing merges with.
        own, theirs = merge(segment), model.encode("\n" + segment)[2:]
        return own if own == theirs else theirs

    return model, SegmentEncoder(encode, merge.segment)


def encode_text(path: str, text: str | None) -> bytes:
    """Ids with begin and end ids, as little-endian unsigned 32-bit integers; null counts as empty."""
    model, encoder = _loaded(path)
    normal = model.normalize(text or "")
    return array("I", [model.bos_id()]).tobytes() + encoder.text_ids(normal) + array("I", [model.eos_id()]).tobytes()


def _decoded(path: str, ids: bytes) -> str:
    return _loaded(path)[0].decode(array("I", ids).tolist())


def encode(text: Column, model: str) -> Column:
    """Token ids of each text. ``model`` is the path of a model file that every executor can read."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([encode_text(model, t.as_py()) for t in texts], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, model: str) -> Column:
    """The text that ids from :func:`encode` stand for; null ids give null."""

    def run(rows: pa.Array) -> pa.Array:
        return pa.array([r.as_py() and _decoded(model, r.as_py()) for r in rows], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(text: Column, model: str) -> Column:
    """struct<ids, text> with both results, for which each text is encoded once."""

    def run(texts: pa.Array) -> pa.Array:
        ids = [encode_text(model, t.as_py()) for t in texts]
        decoded = [_decoded(model, i) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "text"])

    return F.arrow_udf(run, "struct<ids: binary, text: string>")(text)
