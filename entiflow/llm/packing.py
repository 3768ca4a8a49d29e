"""Packing documents into token sequences of a fixed length with hierarchical best fit.

Each task encodes its documents, cuts those longer than a sequence and packs the pieces
best-fit decreasing. Nearly full sequences are done. Underfull ones become items of the
next round, in which fewer tasks pack them again, until one task holds the rest or a round
saves nothing. A task never takes more than ``ITEMS_PER_TASK`` items after the first round.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.byte_bpe import rank_file_encoder
from entiflow.session import materialize
from entiflow.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 1024
#: Free places up to which a sequence counts as nearly full.
SLACK = 4
ITEMS_PER_TASK = 200_000
#: One piece of a document: where it begins in the document and lies in its sequence.
PIECE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i4"),
                  ("ids_crc32", "<u4"), ("offset", "<i4")])
BIN_SCHEMA = "fill int, pieces binary"


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still takes it."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, spaces, n = np.empty(len(sizes), np.int64), 0, 0  # spaces: bit s is set if a bin has s free places
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            bins[item] = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            bins[item], space, n = n, capacity, n + 1
        if space > size:
            by_space[space - size].append(int(bins[item]))
            spaces |= 1 << (space - size)
    return bins


def pack_items(pieces: np.ndarray, counts: np.ndarray, capacity: int) -> pa.RecordBatch:
    """Pack items, each made of the next ``counts`` pieces, and return one row for each bin."""
    item = np.repeat(np.arange(len(counts)), counts)
    sizes = np.bincount(item, pieces["length"], len(counts)).astype(np.int64)
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(sizes[order])
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    places = np.empty_like(sizes)
    places[order] = ends - sizes[order] - np.repeat((ends - sizes[order])[first], np.diff([*first, len(order)]))
    pieces = pieces.copy()
    pieces["offset"] += places[item].astype(np.int32)
    pieces = pieces[np.lexsort((pieces["offset"], bins[item]))]
    edges = np.cumsum([0, *np.bincount(bins[item])]).tolist()
    return bin_rows(np.bincount(bins, sizes).astype(np.int32), [pieces[a:b].tobytes() for a, b in zip(edges, edges[1:])])


def bin_rows(fill, pieces: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(fill, pa.int32()), pa.array(pieces, pa.binary())], ["fill", "pieces"])


def cut_pieces(doc_id: int | None, ids: np.ndarray, capacity: int) -> np.ndarray:
    """The pieces of a document; all but the first are as long as a sequence."""
    ends = np.arange(len(ids), 0, -capacity)[::-1]
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros(len(ends), PIECE)
    out["doc_id"], out["no_id"], out["piece"] = doc_id or 0, doc_id is None, np.arange(len(ends))
    out["start"], out["length"] = starts, ends - starts
    out["ids_crc32"] = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
    return out


def first_bins(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode, cut and pack the documents of each task."""
    def run(batches):
        encoder, rest = rank_file_encoder(tokenizer_file), []
        for batch in batches:
            encoded = (encoder(t or "") for t in batch.column("text").to_pylist())
            pieces = np.concatenate([np.empty(0, PIECE), *(
                cut_pieces(d, np.append(x, np.uint32(end_id)), capacity)
                for d, x in zip(batch.column("doc_id").to_pylist(), encoded))])
            full = pieces["length"] == capacity
            yield bin_rows(pieces["length"][full], [p.tobytes() for p in pieces[full]])
            rest.append(pieces[~full])
        if rest:
            pieces = np.concatenate(rest)
            yield pack_items(pieces, np.ones(len(pieces), np.int64), capacity)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BIN_SCHEMA)


def merge_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack the bins of each task as items."""
    def run(batches):
        pieces = [x for batch in batches for x in batch.column("pieces").to_pylist()]
        if pieces:
            counts = np.array([len(x) // PIECE.itemsize for x in pieces])
            yield pack_items(np.frombuffer(b"".join(pieces), PIECE), counts, capacity)

    return bins.mapInArrow(run, BIN_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all whole texts into as few sequences of at most ``capacity`` tokens as best fit finds.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` in its document,
    ``length``, ``ids_crc32`` of its token ids, ``sequence_id`` and ``offset`` in the
    sequence. Every document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often as they occur, a null id stays null, other columns
    are ignored, and an empty table gives no rows.
    """
    bins = materialize(first_bins(documents, tokenizer_file, end_id, capacity), "sequences")
    done, n = [], None
    while True:
        done.append(bins.filter(F.col("fill") >= capacity - SLACK))
        rest = bins.filter(F.col("fill") < capacity - SLACK)
        before, n = n, rest.count()
        tasks = -(-n // ITEMS_PER_TASK)
        if n < 2 or before is not None and n > 0.99 * before:
            break
        bins = materialize(merge_bins(rest.repartition(tasks), capacity), "sequences")
        if tasks == 1:
            rest = bins
            done.append(rest)
            return unpack(done)
    return unpack([*done, rest])


def unpack(bins: list[DataFrame]) -> DataFrame:
    """One row for each piece of the finished sequences."""
    def run(batches):
        for batch in batches:
            parts = batch.column("pieces").to_pylist()
            pieces = np.frombuffer(b"".join(parts), PIECE)
            sequence = np.repeat(batch.column("sequence_id").to_numpy(), [len(x) // PIECE.itemsize for x in parts])
            columns = [pa.array(pieces["doc_id"], pa.int64(), mask=pieces["no_id"])]
            columns += [pa.array(pieces[c].astype(t)) for c, t in
                        (("piece", np.int32), ("start", np.int64), ("length", np.int64), ("ids_crc32", np.int64))]
            columns += [pa.array(sequence), pa.array(pieces["offset"].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    out = bins[0]
    for more in bins[1:]:
        out = out.unionByName(more)
    return out.withColumn("sequence_id", F.monotonically_increasing_id()).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), path)
