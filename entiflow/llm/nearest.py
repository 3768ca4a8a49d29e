"""Exact top-k search by inner product with the threshold algorithm.

Vectors are kept in blocks. A block lists its vectors by the value of each dimension. A
query walks these lists from the end that suits its sign and scores each vector it meets
in full. The values at the present depth bound the score of any vector not met yet, and
the search stops when that bound can't reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from entiflow.tables import read_table

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
FIRST_DEPTH = 64
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int = SCALE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns to ``keep``, and ``vector``: each component times ``scale``, rounded down.

    Rows with a null id or vector, or with a null or non-finite component, are left out.
    """
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & valid).select(
        F.col("vec_id").cast("long"), *keep, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def blocks(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Blocks of at most ``size`` vectors of one length: ``dims``, ids and packed components."""
    def run(batches):
        for batch in batches:
            ids, vector = batch.column("vec_id").to_numpy(), batch.column("vector")
            ends = vector.offsets.to_numpy()
            lengths, values = np.diff(ends), vector.values.to_numpy()
            for dims in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dims)
                for at in range(0, len(own), size):
                    part = own[at:at + size]
                    packed = values[ends[part][:, None] + np.arange(dims)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dims], pa.int32()), pa.array([ids[part].tobytes()], pa.binary()),
                         pa.array([packed.astype(np.int64).tobytes()], pa.binary())], ["dims", f"{prefix}_ids", f"{prefix}_values"])

    return vectors.mapInArrow(run, f"dims int, {prefix}_ids binary, {prefix}_values binary")


class SortedLists:
    """A block's vectors with the order of each dimension."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[by_id], values[by_id]
        #: How far each query walked down the lists.
        self.depths: list[int] = []
        self.largest = np.abs(values).max(initial=0)
        self.order = np.argsort(self.values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.values, self.order, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to the smaller id."""
        n, used = len(self.ids), np.flatnonzero(query)
        down = query[used] > 0
        depth, seen, scored = min(FIRST_DEPTH, n), np.zeros(n, bool), self.ids == query_id
        # Sums of whole numbers are exact in floating point while they stay below 2**53.
        exact = float(np.abs(query).sum()) * float(self.largest) < 2.0**53
        values, query = (self.float_values, query.astype(np.float64)) if exact else (self.values, query)
        found, scores = np.empty(0, int), np.empty(0, np.int64)
        while True:
            if depth < n and len(used):
                seen[self.order[:depth, used[~down]]] = True
                seen[self.order[n - depth:, used[down]]] = True
                edge = np.where(down, self.sorted[n - depth, used], self.sorted[depth - 1, used])
                bound = (edge * query[used]).sum()
            else:  # the lists end here
                seen[:] = True
                bound = None
            new = np.flatnonzero(seen & ~scored)
            scored[new] = True
            found, scores = np.append(found, new), np.append(scores, (values[new] @ query).astype(np.int64))
            least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else None
            # A vector not met yet could still tie at the bound, and ties go to smaller ids.
            if bound is None or least is not None and bound < least:
                self.depths.append(min(depth, n))
                best = np.arange(len(scores)) if least is None else np.flatnonzero(scores >= least)
                best = best[np.lexsort((self.ids[found[best]], -scores[best]))[:k]]
                return self.ids[found[best]], scores[best]
            if least is not None:  # the best k so far can only be beaten by later ones
                kept = scores >= least
                found, scores = found[kept], scores[kept]
            depth *= 2

    @property
    def float_values(self) -> np.ndarray:
        if not hasattr(self, "_floats"):
            self._floats = self.values.astype(np.float64)
        return self._floats


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k vectors with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames hold ``vec_id`` and whole-number ``vector``. A query is compared with every
    vector of its length but those with its own id; equal scores go to the smaller id, and
    a query with fewer than k such vectors gets all of them. Blocks of queries meet blocks
    of vectors, and each meeting returns k rows a query at most.
    """
    def run(batches):
        last, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["vector_ids"] != last:
                    last = row["vector_ids"]
                    lists = SortedLists(np.frombuffer(last, np.int64),
                                        np.frombuffer(row["vector_values"], np.int64).reshape(-1, row["dims"]))
                ids = np.frombuffer(row["query_ids"], np.int64)
                found = [lists.top(i, q, k) for i, q in
                         zip(ids.tolist(), np.frombuffer(row["query_values"], np.int64).reshape(-1, row["dims"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])),
                     *(pa.array(np.concatenate([f[c] for f in found])) for c in (0, 1))], ["query_id", "vec_id", "score"])

    # Vectors mostly have one length, so their blocks are dealt to slots, and the queries visit every slot.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = blocks(vectors, VECTOR_BLOCK, "vector").withColumn("slot", F.pmod(F.xxhash64("vector_ids"), F.lit(slots)).cast("int"))
    asked = blocks(queries, QUERY_BLOCK, "query").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    met = listed.join(asked, ["dims", "slot"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(run, RESULT).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
