"""Exact search for the largest inner products with ball trees.

The vectors are dealt evenly to shards of bounded size, and each shard holds a ball tree:
every node knows the centre and radius of a ball around its vectors. No vector of a ball
has a larger product with a query q than q * centre + |q| * radius, so nodes are visited
by falling bound and left out once it is below the query's k-th best score so far. Each
query first searches one shard; the k-th score found there is its bar in all others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actseq.llm.tables import first_of_each, id_ranks, written

#: Components of all vectors in a shard, and of all queries searched at once.
SHARD = 1 << 19
BLOCK = 1 << 16
#: Vectors in a leaf at most.
LEAF = 64


def _cuts(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and end."""
    return n * np.arange((1 << level) + 1) // (1 << level)


def _levels(n: int) -> int:
    return max(0, math.ceil(math.log2(max(n, 1) / LEAF)))


def grow(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the vectors in a balanced ball tree, and the centre and radius of each node.

    Node i has the children 2i + 1 and 2i + 2. A node is halved along the line between two
    vectors that lie far apart.
    """
    n, order, centres, radii = len(vectors), np.arange(len(vectors)), [], []
    for level in range(_levels(n) + 1):
        cuts, halves = _cuts(n, level), _cuts(n, level + 1)[1::2]
        for start, end, half in zip(cuts[:-1], cuts[1:], halves, strict=True):
            own = vectors[order[start:end]]
            centres.append(own.mean(0))
            away = np.square(own - centres[-1]).sum(1)
            radii.append(math.sqrt(away.max()))
            if level < _levels(n):
                one = own[away.argmax()]
                other = own[np.square(own - one).sum(1).argmax()]
                order[start:end] = order[start:end][np.argpartition(own @ (other - one), half - start)]
    return order, np.array(centres), np.array(radii)


def search(
    tree: tuple[np.ndarray, np.ndarray, np.ndarray],
    ranks: np.ndarray,
    queries: np.ndarray,
    own: np.ndarray,
    bars: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's k best vectors that reach its bar.

    ``tree`` holds the vectors in tree order, the centres and the radii. Equal scores are
    ordered by ``ranks``; vectors whose rank is the query's ``own`` are passed over.
    """
    vectors, centres, radii = tree
    cuts, leaves = _cuts(len(vectors), _levels(len(vectors))), (1 << _levels(len(vectors))) - 1
    norms, bars = np.linalg.norm(queries, axis=1), bars.copy()
    reach = radii + 1e-9 * (np.linalg.norm(centres, axis=1) + radii)  # more than rounding can take away
    best = (np.array([], int), np.array([], int), np.array([]))
    nodes = [(-np.inf, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while nodes:
        _, node, asking, bounds = heapq.heappop(nodes)
        asking = asking[bounds >= bars[asking]]
        if not len(asking):
            continue
        if node < leaves:
            for child in (2 * node + 1, 2 * node + 2):
                bounds = queries[asking] @ centres[child] + norms[asking] * reach[child]
                heapq.heappush(nodes, (-bounds.max(), child, asking, bounds))
            continue
        start, end = cuts[node - leaves], cuts[node - leaves + 1]
        scores = queries[asking] @ vectors[start:end].T
        row, column = np.nonzero((scores >= bars[asking, None]) & (ranks[start:end] != own[asking, None]))
        found = (asking[row], start + column, scores[row, column])
        query, vector, score = (np.concatenate(pair) for pair in zip(best, found, strict=True))
        order = np.lexsort((ranks[vector], -score, query))
        order = order[first_of_each(query[order], k)]
        best = query, vector, score = query[order], vector[order], score[order]
        last = first_of_each(query, k) & ~first_of_each(query, k - 1)
        bars[query[last]] = np.maximum(bars[query[last]], score[last])
    return best


def _comparable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors, as doubles, without those that hold a null or non-finite component."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def _dealt(rows: DataFrame, components: int) -> tuple[DataFrame, int]:
    """Rows dealt evenly to groups with about ``components`` components each."""
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, math.ceil(count * max(width or 1, 1) / components))
    return rows.withColumn("group", (F.monotonically_increasing_id() % groups).cast("int")), groups


def _matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def _plant(group: pa.Table) -> pa.Table:
    """The ball tree of a shard's vectors, all of one length."""
    group = group.combine_chunks()
    vectors = group.column("vector").chunk(0)
    matrix = _matrix(vectors, len(vectors[0]))
    order, centres, radii = grow(matrix)
    ids = group.column("vec_id").chunk(0).take(pa.array(order))
    columns = [group.column(c)[:1] for c in ("group", "width")] + [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
    columns += [pa.array([a.tobytes()]) for a in (matrix[order], centres, radii)]
    return pa.table(columns, ["shard", "width", "ids", "vectors", "centres", "radii"])


def largest_products(
    vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id and score of the k largest inner products of each asked vector.

    ``asked`` tells from ``vec_id`` which rows of ``vectors`` are queries; all rows but
    those with the query's own id are candidates. Products are sums of doubles, exact for
    whole numbers below 2**53; equal ones are ordered by ``vec_id``, null last. Vectors that
    are null or hold a null or non-finite component take no part, and only vectors of equal
    length are compared. A repeated query row is answered each time.
    """
    rows = written(_comparable(vectors, id_col, vector_col), "finite-vectors").withColumn("width", F.size("vector"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    dealt, shards = _dealt(rows, SHARD)
    planted = f"shard int, width int, ids array<{kind}>, vectors binary, centres binary, radii binary"
    trees = written(dealt.groupBy("group", "width").applyInArrow(_plant, planted), "ball-trees")
    queries = written(_dealt(rows.where(asked), BLOCK)[0].withColumn("query", F.monotonically_increasing_id()), "queries")
    home = F.col("group") % shards  # the shard that a query searches first

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            width, ids, asking = row.column("width")[0].as_py(), row.column("ids").flatten(), row.column("asking").flatten()
            matrix, centres, radii = (np.frombuffer(row.column(c)[0].as_py()) for c in ("vectors", "centres", "radii"))
            tree = matrix.reshape(len(ids), width), centres.reshape(len(radii), width), radii
            query, vec_id, vector, bar = asking.flatten()
            ranks, own = id_ranks(ids, vec_id)
            found = search(tree, ranks, _matrix(vector, width), own, bar.to_numpy(zero_copy_only=False), k)
            columns = [query.take(pa.array(found[0])), ids.take(pa.array(found[1])), pa.array(found[2])]
            yield pa.RecordBatch.from_arrays(columns, ["query", "vec_id", "score"])

    def answers(queries: DataFrame, places: Column) -> DataFrame:
        """What blocks of queries find in the shards of the array ``places``."""
        asking = F.collect_list(F.struct("query", "vec_id", "vector", "bar")).alias("asking")
        blocks = queries.groupBy("group", "width").agg(asking).withColumn("shard", F.explode(places))
        # A broadcast would hold the queries once per shard.
        return blocks.hint("shuffle_merge").join(trees, ["shard", "width"]).mapInArrow(ask, f"query long, vec_id {kind}, score double")

    first = written(answers(queries.withColumn("bar", F.lit(float("-inf"))), F.array(home)), "first-answers")
    bars = first.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("bar"))
    barred = queries.join(bars, "query", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    rest = answers(barred, F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    ranked = first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = queries.select("query", F.col("vec_id").alias("query_id"))
    return ranked.join(names, "query").select("query_id", "rank", "vec_id", "score")
