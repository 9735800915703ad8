"""Packing documents into fixed-length token sequences, first-fit decreasing.

Documents fall at random into groups of bounded size that are packed on their own. In a
group, every full length of a document fills a sequence. What is left of each document
is placed by falling length in the first sequence with room for it, which a tournament
tree over the room of all sequences finds in logarithmic time. The least filled
sequences are then cut up to fill the gaps of the others, so that a group ends with at
most one sequence that isn't full.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from actseq.llm.segments import word_encoder
from actseq.llm.tables import id_field, keyed_texts

#: Documents in a group, on average.
GROUP = 1024


class TournamentTree:
    """Room left in each bin; every inner node holds the larger room of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return that bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """The items of each bin, as indexes into ``sizes``; no size is above ``capacity``."""
    tree, bins = TournamentTree(len(sizes), capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = tree.place(sizes[item])
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Cut pieces (document, start, length) of the least filled bins to fill the others."""
    room = {id(b): capacity - sum(length for _, _, length in b) for b in bins}
    bins = sorted(bins, key=lambda b: room[id(b)])
    at, donor = 0, len(bins) - 1
    while at < donor:
        gap = room[id(bins[at])]
        if not gap:
            at += 1
            continue
        document, start, length = bins[donor].pop()
        moved = min(gap, length)
        bins[at].append((document, start + length - moved, moved))
        room[id(bins[at])] -= moved
        room[id(bins[donor])] += moved
        if moved < length:
            bins[donor].append((document, start, length - moved))
        if not bins[donor]:
            donor -= 1
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document, start, length) that cover every document once."""
    rest = []
    for document, length in enumerate(lengths):
        full = length - length % capacity
        yield from ([(document, at, capacity)] for at in range(0, full, capacity))
        if full < length:
            rest.append((document, full, length - full))
    bins = first_fit_decreasing([length for _, _, length in rest], capacity)
    yield from fill_gaps([[rest[i] for i in items] for items in bins], capacity)


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies, and its token ids.

    ``tokenizer`` is the path of a tokenizers file that every executor can read. Columns:
    doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens (with the end id), sequence_id and offset in it. Null and
    empty texts consist of the end id. Rows without an id and repeated rows are packed
    like any other; full repeats of id and text share a group.
    """
    docs = keyed_texts(docs, id_col, text_col)
    groups = max(1, math.ceil(docs.count() / GROUP))
    fields = [id_field(docs), StructField("start", LongType()), StructField("length", LongType())]
    fields += [StructField("ids", BinaryType())]
    fields += [StructField(name, LongType()) for name in ("doc_tokens", "sequence_id", "offset")]

    def run(group: pa.Table) -> pa.Table:
        encode, end = word_encoder(tokenizer).text_ids, array("I", [end_id]).tobytes()
        ids = [encode(text.as_py() or "") + end for text in group.column("text")]
        first = group.column("group")[0].as_py() << 32
        rows = []
        for number, pieces in enumerate(pack_lengths([len(i) // 4 for i in ids], capacity)):
            offset = 0
            for document, start, length in pieces:
                part = ids[document][4 * start : 4 * (start + length)]
                rows.append((document, start, length, part, len(ids[document]) // 4, first + number, offset))
                offset += length
        documents, *columns = zip(*rows, strict=True)
        return pa.table(
            [group.column("doc_id").take(pa.array(documents)), *map(pa.array, columns)], [f.name for f in fields]
        )

    spread = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text", F.lit(groups)), F.lit(groups)))
    return spread.groupBy("group").applyInArrow(run, StructType(fields))
