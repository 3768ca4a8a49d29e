"""Removing long passages that an earlier document already holds.

A passage of ``WINDOW`` words always holds a whole aligned block of half its length. So the
non-overlapping blocks of all documents are indexed, and every rolling window of the same
length probes the index. That leaves the regions where two documents share a block. Only
those are extended: their windows of full length are compared between documents, and the
union of the shared ones is every maximal repeat of at least ``WINDOW`` words.

Documents are dealt to groups of bounded size. A group sends each hash once, however many of
its documents hold it, to a shard that compares the hashes of all groups; the shard answers
groups, not documents. So a passage that a third of all documents share costs a shard one
entry for each group. Windows are taken as equal if their 63-bit hashes are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.words import hash_windows, hash_words, slices, utf8
from entiflow.tables import read_table

WINDOW = 50
#: Bytes of text in one group of documents.
GROUP_BYTES = 16 << 20
#: Marks of a probe: it is an indexed block, and several documents of its group hold it.
BLOCK, SEVERAL = 1, 2
#: Bits of a window's hash that a probe carries beside its marks; a chance match only costs an extension.
PROBE_BITS = 30


def group_count(documents: DataFrame) -> int:
    """Groups that a table of documents needs, by the length of all its texts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))


def dealt(documents: DataFrame, groups: int) -> GroupedData:
    """The documents in groups of about equal size."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return documents.groupBy(F.pmod(F.xxhash64(key), F.lit(groups)))


def _document_words(table: pa.Table):
    """Position in the table, id and word hashes of each document."""
    texts, ids = utf8(table.column("text").to_pylist()), table.column("doc_id").cast(pa.int64()).to_pylist()
    for part in slices(texts):
        words, first = hash_words(texts[part])
        for i, a, b in zip(range(part.start, part.stop), first, first[1:]):
            yield i, ids[i], words[a:b]


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The packed arrays of all rows, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return first, np.diff(first, append=len(values))


def _to_shards(group: int, shard: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A row for each shard with the group's number and the values that fall to the shard."""
    order = np.argsort(shard, kind="stable")
    first, length = _runs(shard[order])
    packed = {name: [values[order[a:a + n]].tobytes() for a, n in zip(first, length)] for name, values in columns.items()}
    return pa.table({"shard": pa.array(shard[order[first]].astype(np.int64)), "doc_group": pa.array([group] * len(first), pa.int64()),
                     **{name: pa.array(rows, pa.binary()) for name, rows in packed.items()}})


def _to_groups(sent: pa.Table, width: int, hit: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """For each row that a group sent, the values with a hit, if any; ``width`` is the size of a sent hash."""
    ends = np.cumsum([0, *(len(x) // width for x in sent.column("hashes").to_pylist())])
    rows = [(g, slice(a, b)) for g, a, b in zip(sent.column("doc_group").to_pylist(), ends, ends[1:]) if hit[a:b].any()]
    return pa.table({"doc_group": pa.array([g for g, _ in rows], pa.int64()),
                     **{name: pa.array([values[at][hit[at]].tobytes() for _, at in rows], pa.binary()) for name, values in columns.items()}})


def shared_blocks(documents: DataFrame, groups: int, block: int) -> DataFrame:
    """For each group its windows of ``block`` words that are an indexed block and that two documents hold."""
    def probe(key, table):
        windows, blocks = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for _, doc, words in _document_words(table):
            if doc is not None:
                own = hash_windows(words, block) >> np.uint64(2)
                windows.append(np.unique(own))
                blocks.append(own[::block])
        hashes, held = np.unique(np.concatenate(windows), return_counts=True)
        marks = np.where(held > 1, SEVERAL, 0).astype(np.uint32)
        marks[np.searchsorted(hashes, np.unique(np.concatenate(blocks)))] |= BLOCK
        carried = (hashes & np.uint64((1 << PROBE_BITS) - 1)).astype(np.uint32)
        return _to_shards(key[0].as_py(), (hashes >> np.uint64(PROBE_BITS)) % np.uint64(groups), hashes=carried << 2 | marks)

    def compare(table):
        values = _joined(table.column("hashes"), np.uint32)
        order = np.argsort(values)
        first, length = _runs(values[order] >> 2)
        marks = np.bitwise_or.reduceat(values[order], first)
        hit = np.empty(len(values), bool)
        hit[order] = np.repeat((marks & BLOCK > 0) & ((marks & SEVERAL > 0) | (length > 1)), length)
        return _to_groups(table, 4, hit, hashes=values >> 2)

    sent = dealt(documents, groups).applyInArrow(probe, "shard long, doc_group long, hashes binary")
    return sent.groupBy("shard").applyInArrow(compare, "doc_group long, hashes binary")


def shared_windows(documents: DataFrame, groups: int, window: int) -> DataFrame:
    """For each group its windows of ``window`` words that two documents hold, with the smallest id of those."""
    block = window // 2

    def extend(key, table, replies):
        shared = np.unique(_joined(replies.column("hashes"), np.uint32))
        hashes, docs = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, doc, words in _document_words(table):
            if doc is not None and len(words) >= window and len(shared):
                own = (hash_windows(words, block) >> np.uint64(2) & np.uint64((1 << PROBE_BITS) - 1)).astype(np.uint32)
                hit = shared[np.minimum(np.searchsorted(shared, own), len(shared) - 1)] == own
                if hit.any():
                    count = np.cumsum([0, *hit])
                    start = np.arange(len(words) - window + 1)
                    near = count[start + window - block + 1] > count[start]
                    hashes.append(np.unique(hash_windows(words, window)[near] >> np.uint64(1)))
                    docs.append(np.full(len(hashes[-1]), doc, np.int64))
        hashes, docs = np.concatenate(hashes), np.concatenate(docs)
        order = np.lexsort((docs, hashes))
        first, length = _runs(hashes[order])
        hashes, docs = hashes[order[first]], docs[order[first]]
        return _to_shards(key[0].as_py(), (hashes >> np.uint64(31)) % np.uint64(groups),
                          hashes=hashes << np.uint64(1) | (length > 1).astype(np.uint64), docs=docs)

    def compare(table):
        values, docs = _joined(table.column("hashes"), np.uint64), _joined(table.column("docs"), np.int64)
        hashes = values >> np.uint64(1)
        order = np.lexsort((docs, hashes))
        first, length = _runs(hashes[order])
        several = np.bitwise_or.reduceat(values[order], first) & np.uint64(1) > 0
        hit, smallest = np.empty(len(values), bool), np.empty(len(values), np.int64)
        hit[order] = np.repeat(several | (length > 1), length)
        smallest[order] = np.repeat(docs[order[first]], length)
        return _to_groups(table, 8, hit, hashes=hashes, docs=smallest)

    sent = (dealt(documents, groups).cogroup(shared_blocks(documents, groups, block).groupBy("doc_group"))
            .applyInArrow(extend, "shard long, doc_group long, hashes binary, docs binary"))
    return sent.groupBy("shard").applyInArrow(compare, "doc_group long, hashes binary, docs binary")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without words covered by a passage that a document of smaller id holds too.

    Adds ``n_words`` and ``n_removed``. White space stays with the words before it that are
    kept, and an unchanged text stays as it is. Null texts and documents with null ids are
    kept unchanged; rows that repeat an id count as one document.
    """
    def cut(key, table, replies):
        hashes, docs = _joined(replies.column("hashes"), np.uint64), _joined(replies.column("docs"), np.int64)
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        texts = table.column("text").to_pylist()
        n_words, n_removed = [], []
        for i, doc, words in _document_words(table):
            gone = np.zeros(len(words), bool)
            if doc is not None and len(words) >= window and len(hashes):
                own = hash_windows(words, window) >> np.uint64(1)
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                gone = covered_words((hashes[at] == own) & (docs[at] < doc), window)
            if gone.any():
                texts[i] = without_words(texts[i], gone)
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
        out = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        return (out.append_column("n_words", pa.array(n_words, pa.int64()))
                .append_column("n_removed", pa.array(n_removed, pa.int64())))

    own = documents.drop("n_words", "n_removed")
    groups = group_count(own)
    # All passes read the documents in the same groups, so Spark shuffles the texts once.
    schema = own.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return dealt(own, groups).cogroup(shared_windows(own, groups, window).groupBy("doc_group")).applyInArrow(cut, schema)


def covered_words(hit: np.ndarray, window: int) -> np.ndarray:
    """For each word whether a window with a hit covers it; ``hit`` has one value for each window."""
    change = np.zeros(len(hit) + window, np.int32)
    change[:len(hit)] += hit
    change[window:] -= hit
    return np.cumsum(change)[:-1] > 0


def without_words(text: str, gone: np.ndarray) -> str:
    """The text without the marked words and the white space behind them."""
    pieces = re.findall(r"[^ \t-\r]+[ \t-\r]*", text)
    return "".join(p for p, g in zip(pieces, gone.tolist()) if not g)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, of removed words, and a digest of the words kept."""
    kept = F.array_join(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""), " ")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        F.col("doc_id").cast("long"), "n_words", "n_removed",
        F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))
