"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash. From each window of ``WINDOW``
consecutive hashes the smallest is kept, the rightmost of equal ones, with its position.
So two texts that share a passage of at least ``GRAM + WINDOW - 1`` characters share a
kept hash, and the positions say where.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from actseq.llm.tables import id_field, keyed_texts

GRAM = 16
WINDOW = 40
#: Characters hashed at a time; pieces overlap by a window, so the result is the same.
PIECE = 1 << 16
_BASE = 0x5851F42D4C957F2D
_POSITION = np.uint64((1 << 24) - 1)


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """40-bit hashes of all runs of ``gram`` codes, in the upper bits of 64."""
    total = np.zeros(len(codes) - gram + 1, np.uint64)
    for i in range(gram.bit_length()):  # runs of 1, 2, 4, ... codes joined as the bits of gram say
        if i:
            run = run[: len(run) - half] * np.uint64(pow(_BASE, half, 1 << 64)) + run[half:]
        else:
            run, done = codes.astype(np.uint64) + np.uint64(1), 0
        half = 1 << i
        if gram & half:
            total = total * np.uint64(pow(_BASE, half, 1 << 64)) + run[done : done + len(total)]
            done += half
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return (total ^ (total >> np.uint64(32))) & ~_POSITION


@lru_cache(maxsize=2)  # the next document is fingerprinted again in its turn
def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, in order; a short text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.array([], np.uint64), np.array([], np.int64)
    gram = min(GRAM, len(codes))
    grams = len(codes) - gram + 1
    hashes, places = [], []
    for at in range(0, max(grams - WINDOW + 1, 1), PIECE):
        part = _gram_hashes(codes[at : at + PIECE + WINDOW + gram - 2], gram)
        # Later positions give smaller numbers, so the smallest of equal hashes is the rightmost.
        low = part | (_POSITION - np.arange(len(part), dtype=np.uint64))
        width = min(WINDOW, len(low))
        span = 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[: len(low) - width + span], low[width - span :])
        low = low[np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))]
        hashes.append(low >> np.uint64(24))
        places.append((_POSITION - (low & _POSITION)).astype(np.int64) + at)
    kept, where = np.concatenate(hashes), np.concatenate(places)
    new = np.concatenate([[True], where[1:] != where[:-1]])
    return kept[new], where[new]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of kept hashes that two fingerprints have in common, repeats included; 0 to 1."""
    if not len(one) and not len(other):
        return 1.0
    shared = (Counter(one.tolist()) & Counter(other.tolist())).total()
    return 2 * shared / (len(one) + len(other))


def written_out(hashes: np.ndarray) -> str:
    """Ten hexadecimal digits for each kept hash."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, hashes, positions) per row of ``docs``: the kept hashes and where their runs begin.

    Positions count characters from 0. Null and empty texts have empty arrays.
    """
    docs = keyed_texts(docs, id_col, text_col)
    fields = StructType([id_field(docs), *StructType.fromDDL("hashes array<long>, positions array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t.as_py() or "") for t in batch.column(1)]
            hashes = pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64()))
            places = pa.array([p for _, p in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), hashes, places], fields.names)

    return docs.mapInArrow(run, fields)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame, run: Callable[[str, str], tuple], schema: str) -> DataFrame:
    """``run(text, text of the next document)`` for each document in ascending order of doc_id.

    The last document is followed by the first. Ranges of ids of about equal size are worked
    on apart; the first document of each range is also sent to the range before it. ``docs``
    has a numeric doc_id and a text. Documents without an id come first, rows that share
    one are ordered by their text. ``schema`` names the columns of ``run``'s results.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("double"), F.lit(-np.inf)).alias("place"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = ids.agg(F.percentile_approx("place", steps, 10 * ranges)).first()[0] or []
    splits = [-np.inf, *(sorted({c for c in cuts if np.isfinite(c)}) or [0.0]), np.inf]
    splitter = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    firsts = [r[1] for r in splitter.transform(ids).groupBy("range").agg(F.min("place")).sort("range").collect()]
    used = [r for r in range(len(splits) - 1) if any(splits[r] <= f < splits[r + 1] for f in firsts)]
    before = dict(zip(firsts, used[-1:] + used[:-1], strict=True))
    follows = spark.createDataFrame([(f, r) for f, r in before.items()], "leader double, earlier int")

    placed = splitter.transform(docs.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-np.inf))))
    own = F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("earlier").alias("range"), F.lit(True).alias("borrowed"))
    sent = placed.join(F.broadcast(follows), placed.place == follows.leader, "left").select(
        "doc_id", "text", F.explode(F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("to")
    )
    fields = StructType([docs.schema["doc_id"], *StructType.fromDDL(schema)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds, last = to_arrow_schema(fields), None
        for batch in batches:
            rows = []
            for place, text, borrowed in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = text.as_py() or ""
                if last is not None:
                    rows.append((last[0], *run(last[1], text)))
                last = None if borrowed.as_py() else (place.as_py(), text)
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)

    return (
        sent.select("doc_id", "text", "to.borrowed", "to.range")
        .repartitionById(len(splits) - 1, F.col("range"))
        .sortWithinPartitions("borrowed", "doc_id", "text")
        .mapInArrow(work, fields)
    )


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of the text with half of it replaced by the next one.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. Null texts count as empty; an empty text has an empty fingerprint.
    """

    def run(text: str, following: str) -> tuple:
        edited = half_replaced(text, following)
        own, other, beside = (winnow(t)[0] for t in (text, edited, following))
        digest = sha256(edited.encode()).hexdigest()
        return len(text), digest, written_out(own), written_out(other), likeness(own, other), likeness(own, beside)

    return with_following(
        keyed_texts(docs, id_col, text_col),
        run,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
