"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products of whole-number vectors, computed in a residue number system: for
each of several small primes the matrices are reduced to remainders and multiplied in single
precision, where their sums stay exact, and the Chinese remainder theorem gives the signed
score. Anchors meet all vectors in blocks twice, first for the best of their own label, then
for those of other labels within a window of each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from entiflow.llm.nearest import whole_vectors
from entiflow.session import materialize

POSITIVES, NEGATIVES = 5, 3
#: A negative's score as percent of the positive's, at least and at most.
LOWEST, HIGHEST = 50, 95
ANCHOR_BLOCK, VECTOR_BLOCK = 256, 8192
#: The largest primes below 256. Their product exceeds 2**64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Dimensions whose products of remainders, at most 125 * 125 each, add up to less than 2**24.
EXACT_DIMS = 1024


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, whole numbers that fit 64 bits."""
    largest = np.abs(a.astype(np.float64)).max(initial=0) * np.abs(b.astype(np.float64)).sum(axis=1).max(initial=0)
    score, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        half = prime // 2
        left, right = (((x % prime + half) % prime - half).astype(np.float32) for x in (a, b))
        rest = np.zeros(score.shape, np.int64)
        for at in range(0, a.shape[1], EXACT_DIMS):
            rest += (left[:, at:at + EXACT_DIMS] @ right[:, at:at + EXACT_DIMS].T).astype(np.int64)
        # The next digit of the score in mixed radix; signed digits give signed scores.
        digit = ((rest - score) % prime * pow(modulus, -1, prime) + half) % prime - half
        score += digit * np.int64(modulus % 2**64 - (2**64 if modulus % 2**64 >= 2**63 else 0))
        modulus *= prime
        if modulus > 2.1 * largest:
            break
    return score


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` rows whose ``vector`` has the same length, ``dims``; each column is packed into bytes."""
    names = rows.columns

    def run(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for dims in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dims)
                for at in range(0, len(own), size):
                    part = batch.take(pa.array(own[at:at + size]))
                    columns = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dims], pa.int32()), *(pa.array([c.to_numpy().astype(np.int64).tobytes()], pa.binary()) for c in columns)],
                        ["dims", *names])

    return rows.mapInArrow(run, ", ".join(["dims int", *(f"{n} binary" for n in names)]))


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores, highest first and equal ones in order."""
    own = np.flatnonzero(allowed)
    if len(own) > k:
        found = scores[own]
        own = own[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return own[np.argsort(-scores[own], kind="stable")[:k]]


def meet(anchors: DataFrame, blocks: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """The rows that ``choose`` makes of the scores of each block of anchors with each of the written ``blocks`` of vectors."""
    slots = max(1, blocks.count())
    listed = blocks.withColumn("slot", F.pmod(F.xxhash64("vec_id"), F.lit(slots)).cast("int"))
    asked = packed(anchors, ANCHOR_BLOCK)
    asked = asked.select("dims", F.struct(*anchors.columns).alias("anchor"), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))

    def unpack(row, dims):
        own = {name: np.frombuffer(value, np.int64) for name, value in row.items() if name not in ("dims", "slot", "anchor")}
        return own | {"vector": own["vector"].reshape(len(own["vec_id"]), dims)}

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                anchor, vectors = unpack(row["anchor"], row["dims"]), unpack(row, row["dims"])
                order = np.argsort(vectors["vec_id"], kind="stable")
                vectors = {name: values[order] for name, values in vectors.items()}
                found = choose(anchor, vectors, exact_products(anchor["vector"], vectors["vector"]))
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in zip(*found)] or
                                                 [pa.array([], pa.int64())] * len(names), names)

    names = [field.split()[0] for field in schema.split(", ")]
    return listed.join(asked, ["dims", "slot"]).mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For every anchor and each of its best ``positives`` the best ``negatives`` within the window of scores.

    Both frames hold ``vec_id``, ``label`` and whole-number ``vector``. Positives are the
    highest scores of the anchor's own label, without rows of its id; negatives are of other
    labels and score ``lowest`` to ``highest`` percent of the positive. Equal scores go by the
    smaller id. Vectors of another length never meet, and a pair without any negative has no row.
    """
    blocks = materialize(packed(vectors.select("vec_id", "label", "vector"), VECTOR_BLOCK), "vectors")

    def own_label(anchor, listed, scores):
        return [(i, listed["vec_id"][at], row[at])
                for i, label, row in zip(anchor["vec_id"], anchor["label"], scores)
                for at in best(row, (listed["label"] == label) & (listed["vec_id"] != i), positives)]

    def other_labels(anchor, listed, scores):
        out, at = [], 0
        for i, label, n, row in zip(anchor["vec_id"], anchor["label"], anchor["n"], scores):
            other = listed["label"] != label
            for positive, score in zip(anchor["positives"][at:at + n], anchor["scores"][at:at + n]):
                window = (row >= -(-lowest * score // 100)) & (row <= highest * score // 100)
                out += [(i, positive, listed["vec_id"][j], score, row[j]) for j in best(row, other & window, negatives)]
            at += n
        return out

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    liked = (meet(anchors.select("vec_id", "label", "vector"), blocks, own_label, "anchor_id long, vec_id long, score long")
             .withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives))
    # An anchor has a handful of positives at most.
    gathered = liked.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("liked"))
    windows = anchors.join(gathered, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.size("liked").alias("n"), F.col("liked.vec_id").alias("positives"), F.col("liked.score").alias("scores"))
    pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet(windows, blocks, other_labels, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(pair)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps of 1/256 of all rows with a label and a vector of finite numbers."""
    whole = whole_vectors(embeddings.filter("label is not null"), keep=("label",))
    return whole.withColumn("label", F.col("label").cast("long"))
