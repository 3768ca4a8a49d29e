"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Every document gets a 64-bit fingerprint of its word shingles. The distinct fingerprints
are dealt to shards that overlap at their boundaries, so that any two within the distance
meet in one shard. There a vantage-point tree finds the close pairs: fingerprints are
split by their Hamming distance to a vantage point, and the triangle inequality rules out
all but a band around the split. A shard returns no pairs, only for each fingerprint the
smallest one of its local group; connected components of these links are the groups.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.words import slices, utf8, word_spans
from entiflow.operators.graph import connected_components, smallest_linked
from entiflow.session import materialize
from entiflow.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that a tree leaf compares with one another directly.
LEAF = 512


def fingerprint(text: bytes, starts: list[int], ends: list[int], shingle: int) -> int:
    """Fingerprint of a text of single-blank separated words that begin and end at the given places."""
    import xxhash

    if not starts:
        return 0
    last = max(1, len(starts) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], HASH_SEED) for a, b in zip(starts[:last], ends[min(shingle, len(ends)) - 1:])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text, A to Z taken as lower case.

    A text without words has fingerprint zero, a text shorter than a shingle that of all
    its words. Repeated rows give repeated results; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            out = []
            texts = [b" ".join(t.lower().split()) for t in utf8(batch.column("text").to_pylist())]
            for part in slices(texts):
                _, starts, ends, first = word_spans(texts[part])
                offset = 0
                for text, a, b in zip(texts[part], first, first[1:]):
                    out.append(fingerprint(text, (starts[a:b] - offset).tolist(), (ends[a:b] - offset).tolist(), shingle))
                    offset += len(text) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(out, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def close_links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that link all of ``points`` within ``bits`` of each other, directly or over other points.

    Walks a vantage-point tree. Points whose distances to the vantage point add up to no
    more than ``bits`` are close by the triangle inequality and are linked to it alone.
    """
    left, right = [], []

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        for at in range(0, len(a), LEAF):
            i, j = np.nonzero(np.bitwise_count(points[a[at:at + LEAF], None] ^ points[b]) <= bits)
            left.append(a[at + i])
            right.append(b[j])

    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            compare(own, own)
            continue
        distance = np.bitwise_count(points[own] ^ points[own[0]])
        near = own[distance <= bits]
        left.append(near)
        right.append(np.full(len(near), own[0]))
        core = distance <= bits // 2  # all within the bits of one another, and linked above
        split = int(np.median(distance))
        inner, outer = distance <= split, distance > split
        if not outer.any():
            inner, outer = distance < split, distance >= split
            split -= 1
        if not inner.any():  # all are equally far from the vantage point
            compare(own[~core], own)
            continue
        # Only points in a band around the split can be close to one on the other side.
        compare(own[inner & (distance > split - bits)], own[outer & (distance <= split + bits)])
        todo += [own[inner], own[outer]]
    return np.concatenate([*left, np.empty(0, int)]), np.concatenate([*right, np.empty(0, int)])


def shard_links(points: DataFrame, bits: int) -> DataFrame:
    """(src, dst) links that connect all distinct ``fingerprint`` values within ``bits`` of each other.

    The 64 bits are cut into one part more than may differ, so two close fingerprints
    agree in at least one part; each is sent to one shard for every part's value.
    """
    width = -(-64 // (bits + 1))
    parts = [F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(
        F.shiftleft("fingerprint", width * i), 64 - min(width, 64 - width * i)).alias("value")) for i in range(bits + 1)]
    shards = points.select("fingerprint", F.explode(F.array(*parts)).alias("shard"))
    # Most shards hold one fingerprint and need no comparison.
    dealt = shards.groupBy("shard").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)

    def run(batches):
        for batch in batches:
            src, dst = [], []
            for members in batch.column("members"):
                own = np.sort(members.values.to_numpy().view(np.uint64))
                group = smallest_linked(len(own), *close_links(own, bits))
                linked = np.flatnonzero(group != np.arange(len(own)))
                src.append(own[linked])
                dst.append(own[group[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)], ["src", "dst"])

    return dealt.select("members").mapInArrow(run, "src long, dst long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that a document is linked with.

    Documents link if their fingerprints differ in at most ``bits`` bits; groups are
    closed over links. All documents without words form one group. Null ids belong to
    their group, but never name it unless it has no other id.
    """
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(shard_links(points.select("fingerprint"), bits))
    named = points.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_each(documents: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, with all columns: the one with the smallest id.

    A document without an id is kept only if its whole group has none. Of rows that repeat
    an id within a group one is kept.
    """
    # Ids may be missing or repeat, so rows are numbered, and written to keep their numbers.
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle, bits)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", F.col("document.doc_id").alias("id")), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
