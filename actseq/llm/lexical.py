"""Ranked lexical search with inverted lists and Block-Max MaxScore.

Documents are indexed where they are read: every task cuts its rows into segments with an
inverted list per term. A list is stored in compressed blocks of postings, and beside each
block stand its highest term count and shortest document, from which an upper bound of the
scores in it follows for any corpus statistics.

A query takes its lists by falling bound. As long as the bounds of the remaining lists
add up to the k-th best score so far or more, lists are essential: they are read whole and
bring new documents. After that, the remaining ones can only raise documents already met.
These are given up without reading a block when its bound shows that they can't reach the
k-th score. The best of all segments are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actseq.llm.tables import id_ranks, keyed_texts, written
from actseq.llm.textstats import buffer_of, hashed_words, row_slices

#: Terms in a segment, about, and postings in a block at most.
SEGMENT = 2_000_000
POSTINGS = 128
#: Queries that are searched together.
BLOCK = 256
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def terms_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) arrays of the lower-cased terms, piece by piece; only A-Z change."""
    data, offsets = buffer_of(texts)
    for rows, hashes, _ in hashed_words(_LOWER[data], offsets, _BREAKS):
        yield rows, hashes


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 in as few groups of seven bits as each needs, and where each starts."""
    lengths = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        lengths += values >> bits > 0
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(int(lengths.sum()), np.uint8)
    for i in range(int(lengths.max(initial=0))):
        long = lengths > i
        out[starts[long] + i] = (values[long] >> 7 * i & 127) | np.where(lengths[long] > i + 1, 128, 0)
    return out, starts


def unpacked(data: np.ndarray) -> np.ndarray:
    last = data < 128
    starts = np.flatnonzero(np.concatenate([[True], last[:-1]])) if len(data) else np.array([], int)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(data) else np.array([], np.int64)


_ARRAYS = {  # of a segment, with the types of their elements
    "lengths": np.int32,  # terms of each document
    "lists": np.int32,  # first block of each term, and the end
    "first": np.int32,  # first document of each block
    "most": np.int32,  # highest count of the term in a document of the block
    "shortest": np.int32,  # terms of the shortest document in the block
    "held": np.uint8,  # postings in the block
    "starts": np.int64,  # first byte of each block, and the end
    "postings": np.uint8,  # gaps between documents, each followed by the count there
}


def inverted(rows: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """The distinct terms, the documents that hold each, and the arrays of a segment."""
    order = np.argsort(terms, kind="stable")  # rows ascend already
    rows, terms = rows[order], terms[order]
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]]) if len(terms) else np.array([], bool)
    posting = np.flatnonzero(new_term | np.concatenate([[True], rows[1:] != rows[:-1]])) if len(terms) else np.array([], int)
    counts = np.diff(np.append(posting, len(rows)))
    rows, new_term = rows[posting], new_term[posting]
    heads = np.flatnonzero(new_term)
    frequencies = np.diff(np.append(heads, len(rows)))
    blocks = np.flatnonzero((np.arange(len(rows)) - np.repeat(heads, frequencies)) % POSTINGS == 0)
    gaps = np.diff(rows, prepend=0)
    gaps[blocks] = rows[blocks]
    data, starts = packed(np.stack([gaps, counts], 1).ravel())
    arrays = {
        "lengths": lengths,
        "lists": np.append(np.searchsorted(blocks, heads), len(blocks)),
        "first": rows[blocks],
        "most": np.maximum.reduceat(counts, blocks) if len(blocks) else counts,
        "shortest": np.minimum.reduceat(lengths[rows], blocks) if len(blocks) else counts,
        "held": np.diff(np.append(blocks, len(rows))),
        "starts": np.append(starts[2 * blocks], len(data)),
        "postings": data,
    }
    return terms[posting][heads], frequencies, arrays


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The segments of ``docs``, for ``best_documents``; written once below the shared folder.

    Null and empty texts have no terms. Repeated rows and rows without an id are indexed
    like any other. Terms are told apart by 64-bit hashes.
    """
    docs = keyed_texts(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segment(ids: list[pa.Array], rows: list[np.ndarray], terms: list[np.ndarray], documents: int) -> pa.RecordBatch:
        row, term = np.concatenate(rows), np.concatenate(terms)
        lengths = np.bincount(row, minlength=documents)
        distinct, frequencies, arrays = inverted(row, term, lengths)
        made = {"documents": pa.array([int((lengths > 0).sum())]), "all_terms": pa.array([len(row)])}
        lists = {"ids": pa.concat_arrays(ids), "terms": pa.array(distinct.view(np.int64)), "frequencies": pa.array(frequencies)}
        made |= {name: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for name, a in lists.items()}
        made |= {name: pa.array([arrays[name].astype(kind).tobytes()]) for name, kind in _ARRAYS.items()}
        return pa.RecordBatch.from_arrays(list(made.values()), list(made))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, terms, documents, held = [], [], [], 0, 0
        for batch in batches:
            for part in row_slices(batch.column("text")):
                texts = batch.column("text")[part]
                for row, term in terms_of(texts):
                    rows.append(row + documents)
                    terms.append(term)
                    held += len(row)
                ids.append(batch.column("doc_id")[part])
                documents += len(texts)
                if held >= SEGMENT or documents >= SEGMENT:
                    yield segment(ids, rows, terms, documents)
                    ids, rows, terms, documents, held = [], [], [], 0, 0
        if held:
            yield segment(ids, rows, terms, documents)

    columns = f"documents long, all_terms long, ids array<{kind}>, terms array<long>, frequencies array<long>"
    return written(docs.mapInArrow(index, ", ".join([columns, *(f"{name} binary" for name in _ARRAYS)])), "text-index")


class Segment:
    """A segment opened for searching in a corpus of ``documents`` with ``all_terms`` terms."""

    def __init__(self, row: pa.RecordBatch, documents: int, all_terms: int):
        self.ids, self.terms = row.column("ids").flatten(), row.column("terms").flatten().to_numpy().view(np.uint64)
        self.arrays = {name: np.frombuffer(row.column(name)[0].as_py(), kind) for name, kind in _ARRAYS.items()}
        self.ranks = id_ranks(self.ids)[0]

        def size(lengths: np.ndarray) -> np.ndarray:
            return 75 + 25 * lengths.astype(np.int64) * documents // all_terms

        self.sizes = size(self.arrays["lengths"])
        #: What a document of each block gains at most per unit of the term's weight.
        self.bounds = gain(self.arrays["most"], size(self.arrays["shortest"]))
        self.peaks = np.maximum.reduceat(self.bounds, self.arrays["lists"][:-1])
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks and what each gains per unit of weight."""
        starts, ends = self.arrays["starts"][blocks], self.arrays["starts"][blocks + 1]
        if len(blocks) == blocks[-1] - blocks[0] + 1:
            starts, ends = starts[:1], ends[-1:]
        data = [self.arrays["postings"][a:b] for a, b in zip(starts, ends, strict=True)]
        gaps, counts = unpacked(np.concatenate(data)).reshape(-1, 2).T
        held = self.arrays["held"][blocks].astype(np.int64)
        heads = np.cumsum(held) - held
        rows = np.cumsum(gaps)
        rows -= np.repeat(rows[heads] - gaps[heads], held)  # a block's first gap counts from document 0
        return rows, gain(counts, self.sizes[rows])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.whole:
            self.whole[term] = self.postings(np.arange(*self.arrays["lists"][term : term + 2]))
        return self.whole[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents with a score above 0, best first and equal ones by id, and their scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = (self.terms[at] == terms) & (weights > 0)
        at, weights = at[known], weights[known]
        order = np.argsort(-weights * self.peaks[at], kind="stable")
        at, weights = at[order], weights[order]
        left = np.append(np.cumsum((weights * self.peaks[at])[::-1])[::-1], 0)  # what the lists from each on can add
        scores, bar, essential = np.zeros(len(self.sizes), np.int64), 1, 0

        def kth(found: np.ndarray) -> int:
            high = found[found >= bar]
            return int(np.partition(high, len(high) - k)[len(high) - k]) if len(high) >= k else bar

        while essential < len(at) and left[essential] >= bar:
            rows, gains = self.whole_list(int(at[essential]))
            scores[rows] += weights[essential] * gains
            bar, essential = kth(scores), essential + 1
        found = np.flatnonzero(scores)
        for i in range(essential, len(at)):
            start, end = self.arrays["lists"][at[i] : at[i] + 2]
            block = start + np.searchsorted(self.arrays["first"][start:end], found, "right") - 1
            inside = block >= start
            within_reach = scores[found] + left[i + 1] + np.where(inside, weights[i] * self.bounds[block], 0) >= bar
            found, block = found[within_reach], np.unique(block[within_reach & inside])
            if len(block):
                rows, gains = self.postings(block)
                scores[rows] += weights[i] * gains
            bar = kth(scores[found])
        found = found[scores[found] >= bar]
        found = found[np.lexsort((self.ranks[found], -scores[found]))[:k]]
        return found, scores[found]


def gain(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What a term's count in a document adds to its score per unit of weight; rises to a million."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * sizes)


def best_documents(
    index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents of an index for each query text.

    Rare terms weigh more, repeats of a term in a document add less and less, and in long
    documents each counts for less. Scores are whole numbers; equal ones are ordered by
    ``doc_id``, null last. Repeated terms of a query count each time. Queries without a term
    of the corpus give no rows; repeated query rows are answered each time.
    """
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    number = F.monotonically_increasing_id()
    queries = queries.select(number.alias("query"), F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    queries = written(queries, "numbered-queries")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms in terms_of(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(rows)), pa.array(terms.view(np.int64))], ["query", "term"])

    asked = queries.select("query", "text").mapInArrow(split, "query long, term long").groupBy("query", "term").agg(F.count("*").alias("repeats"))
    lists = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("l")).select(F.col("l.terms").alias("term"), "l.frequencies")
    frequencies = lists.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("frequencies").alias("documents"))
    documents, all_terms = (int(n or 0) for n in index.agg(F.sum("documents"), F.sum("all_terms")).first())
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("documents") + 1)))
    weighted = asked.join(frequencies, "term").select("query", F.struct("term", (weight * F.col("repeats")).alias("weight")).alias("term"))
    grouped = weighted.groupBy("query").agg(F.collect_list("term").alias("terms"))
    block = (F.col("query") % blocks).cast("int").alias("block")
    grouped = grouped.groupBy(block).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            segment = Segment(row, documents, all_terms)
            for query in row.column("queries").flatten():
                terms, weights = query["terms"].values.flatten()
                found, scores = segment.best(terms.to_numpy().view(np.uint64), weights.to_numpy(), k)
                columns = [pa.array([query["query"].as_py()] * len(found), pa.int64()), segment.ids.take(pa.array(found)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    kind = index.schema["ids"].dataType.elementType.simpleString()
    # Each segment meets every block of queries, in as many places as there are segments.
    places = max(1, index.count())
    grouped = grouped.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    met = index.withColumn("place", F.pmod(F.xxhash64(number), F.lit(places)).cast("int"))
    met = met.join(grouped.hint("shuffle_merge"), "place")  # a broadcast would hold the queries once per place
    found = met.mapInArrow(search, f"query long, doc_id {kind}, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
