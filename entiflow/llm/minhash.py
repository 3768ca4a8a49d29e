"""Near-duplicate documents by the exact Jaccard likeness of their word shingles.

Every distinct set of shingles is sketched by the smallest of its hashes, all from one hash
function. Inverted lists hold, for each retained value with the next ones behind it, the sets
whose sketches share that run. Sets of one list meet in a task. There the overlaps of their
retained values estimate the likeness over the sketch of each union, and pairs that may reach
the limit are confirmed on the full sets.

Copies are one set, and lists with the same members are compared once. Near copies share many
lists with slightly different members, so such lists are joined into one where that sends fewer
texts. A long list is cut into parts, and every two parts meet, so no task holds a whole list. A
task returns no pairs, only a link from each set to the first of those it is connected with.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.words import hash_windows, hash_words, slices, utf8
from entiflow.operators.graph import connected_components, smallest_linked
from entiflow.session import discard, materialize
from entiflow.tables import read_table

SHINGLE_WORDS = 5
#: Percent of the union that two sets must share.
LIKENESS = 85
#: Smallest hashes kept of each set, and how many of them in a row make the key of a list. Sets at
#: the limit have an equal run for certain if all their hashes are kept, and else but for one pair in 10**9.
RETAINED, RUN = 48, 3
#: How far an estimate may lie below the true likeness: six standard deviations at the limit.
MARGIN = 0.31
#: Most sets and bytes of text in one part of a list.
PART_SETS, PART_BYTES = 512, 4 << 20
#: Numbers in one table of sets by values.
TABLE_CELLS = 1 << 23


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order; a text of fewer words is one shingle."""
    out = []
    for part in slices(texts):
        words, first = hash_words([t.lower() for t in texts[part]])
        out += [np.unique(hash_windows(words[a:b], min(shingle, b - a))) if b > a else np.empty(0, np.uint64)
                for a, b in zip(first, first[1:])]
    return out


def sketches(documents: DataFrame, shingle: int) -> DataFrame:
    """For each row its ``text`` and ``doc_id``, the size and a digest of its set, and the keys of its lists."""
    def run(batches):
        for batch in batches:
            sets = shingle_sets(utf8(batch.column("text").to_pylist()), shingle)
            runs = [hash_windows(s[:RETAINED], RUN).view(np.int64) for s in sets]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            keys = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                                            pa.array(np.concatenate([np.empty(0, np.int64), *runs])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "text")), pa.array([len(s) for s in sets], pa.int64()),
                 pc.fill_null(pc.binary_length(batch.column("text")), 0), pa.array(digests, pa.binary()), keys],
                ["row", "doc_id", "text", "n_shingles", "bytes", "digest", "keys"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "row long, doc_id long, text string, n_shingles long, bytes int, digest binary, keys array<long>")


def _parts(n: str, size: str) -> Column:
    """In how many parts so many sets with texts of so many bytes are compared."""
    return F.greatest(F.ceil(F.col(n) / PART_SETS), F.ceil(F.col(size) / PART_BYTES)).cast("int")


def meetings(sets: DataFrame) -> DataFrame:
    """``row`` and ``meeting``: which sets are to be compared with each other.

    ``sets`` holds ``row``, ``keys`` and ``bytes``. Lists that share sets, directly or through
    others, form a family. It meets as a whole where that sends fewer texts than its lists do.
    """
    keyed = sets.select("row", F.explode("keys").alias("key"))
    # Most runs belong to one set, and their keys go no further.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = materialize(keyed.join(shared, "key").join(sets.select("row", "bytes"), "row"), "members")
    lists = materialize(members.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("members"), F.sum("bytes").alias("bytes"), F.min("row").alias("first"))
        .groupBy("n", "members").agg(F.min("key").alias("key"), F.max(_parts("n", "bytes")).alias("parts"), F.min("first").alias("first")), "lists")
    listed = members.join(lists, "key")
    families = connected_components(listed.select(F.col("row").alias("src"), F.col("first").alias("dst")).distinct())
    whole = (families.join(members.select("row", "bytes").distinct(), F.col("id") == F.col("row"))
             .groupBy("component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
             .select("component", F.col("n"), _parts("n", "bytes").alias("together")))
    apart = (lists.join(families, F.col("first") == F.col("id")).groupBy("component").agg(F.sum(F.col("n") * F.col("parts")).alias("sent")))
    met_whole = materialize(whole.join(apart, "component").filter(F.col("n") * F.col("together") <= F.col("sent"))
                            .join(families, "component").select(F.col("id").alias("row"), F.col("component").alias("key"), F.col("together").alias("parts")), "families")
    to_meet = met_whole.unionByName(listed.join(met_whole.select("row"), "row", "left_anti").select("row", "key", "parts"))
    own = F.pmod(F.xxhash64("row", "key"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (to_meet.select("row", "key", own.alias("own"), other.alias("other"))
            .select("row", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, from the inverted lists of all values that several hold."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count > 1
    column, held = np.cumsum(several) - 1, several[place]
    column, owner = column[place[held]], owner[held]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(1, TABLE_CELLS // len(sets))
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), min(width, int(several.sum()) - start)), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        shared += table @ table.T
    return shared


def estimates(sets: list[np.ndarray]) -> np.ndarray:
    """Likeness of each two sets among the smallest values of their union, as far as both sketches reach."""
    kept = [s[:RETAINED] for s in sets]
    reach = np.array([s[RETAINED - 1] if len(s) > RETAINED else np.iinfo(np.uint64).max for s in sets], np.uint64)
    within = np.stack([np.searchsorted(k, reach, "right") for k in kept])
    shared = overlaps(kept)
    return shared / np.maximum(within + within.T - shared, 1)


def alike(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets that share at least ``percent`` of their union."""
    likely = np.triu(estimates(sets) >= percent / 100 - MARGIN, 1)
    rows = np.flatnonzero(likely.any(axis=0) | likely.any(axis=1))
    if not len(rows):
        return rows, rows
    size, shared = np.array([len(sets[i]) for i in rows]), overlaps([sets[i] for i in rows]).astype(np.int64)
    a, b = np.nonzero((100 * shared >= percent * (size[:, None] + size - shared)) & likely[np.ix_(rows, rows)])
    return rows[a], rows[b]


def confirmed_links(met: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(src, dst) links that connect all sets of a meeting that are alike, from their ``row`` and ``text``."""
    def run(table):
        order = np.argsort(table.column("meeting").to_numpy(), kind="stable")
        table = table.take(order)
        meeting, rows = table.column("meeting").to_numpy(), table.column("row").to_numpy()
        begin = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
        src, dst = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in zip(begin, np.append(begin[1:], len(rows))):
            sets = shingle_sets(utf8(table.column("text")[a:b].to_pylist()), shingle)
            group = smallest_linked(b - a, *alike(sets, percent))
            linked = np.flatnonzero(group != np.arange(b - a))
            src.append(rows[a:b][linked])
            dst.append(rows[a:b][group[linked]])
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return met.groupBy("bucket").applyInArrow(run, "src long, dst long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = LIKENESS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id a document is linked with) and ``kept``.

    Documents link if their sets of shingles, A to Z taken as lower case, share at least
    ``percent`` of their union; groups are closed over links. A text of fewer words than a
    shingle is one shingle, and one without words has none and is linked with nothing. A
    document is kept if it names its group. Null ids belong to their group, but name it only
    if it has no other id. Rows that repeat an id count as documents; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = materialize(sketches(documents, shingle), "sketches")
    full = rows.filter("n_shingles > 0")
    distinct = materialize(full.groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")), "sets")
    sets = full.select("row", "keys", "bytes").join(distinct.select("row"), "row")
    met = materialize(meetings(sets).distinct(), "meetings")
    # Only texts that meet others are sent on.
    texts = rows.select("row", "text").join(materialize(met.select("row").distinct(), "rows"), "row", "left_semi").join(met, "row")
    # Small meetings share a bucket, so that a task hashes many texts at once.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), met.count() // PART_SETS)
    links = materialize(confirmed_links(texts.withColumn("bucket", F.pmod("meeting", F.lit(buckets))), shingle, percent), "links")
    groups = connected_components(links)
    named = distinct.join(groups.withColumnRenamed("id", "row"), "row", "left").select(
        "digest", "first_id", F.coalesce("component", "row").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
             .join(named.join(names, "component").select("digest", "component_id"), "digest", "left")
             .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
    for done in (met, links):
        discard(done)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
