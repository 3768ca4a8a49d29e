"""Token ids of a corpus stored as compressed byte planes, and read back.

A table of chunks is written; a chunk holds whole documents in id order. Its token ids
are cut into fixed-size blocks, each block is transposed into four byte planes (all lowest
bytes, then all second bytes, ...), and each plane is compressed with zstandard. The
planes of small vocabularies' upper bytes shrink to almost nothing. The chunk's index says
where each plane ends and which documents it holds. The container is Parquet, so the files
can lie in any store that Spark writes to.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from entiflow.llm.encoding import encode_all, word_encoder
from entiflow.session import scratch_folder
from entiflow.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK_SCHEMA = ("part int, chunk int, n_ids long, planes binary, plane_ends array<long>, "
                "doc_ids array<long>, doc_lengths array<long>")


def shuffle_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The compressed byte planes of every block of ``ids``, and where each plane ends."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(np.ascontiguousarray(plane)) for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return b"".join(planes), np.cumsum([len(p) for p in planes]).tolist()


def unshuffle_planes(planes: bytes, ends: list[int]) -> np.ndarray:
    """The ids that ``shuffle_planes`` stored."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(decompress(planes[a:b]), np.uint8) for a, b in zip([0, *ends], ends)]
    blocks = [np.stack(raw[i:i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate([*blocks, np.empty(0, "<u4")])


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``path`` in ascending ``doc_id`` order.

    A null or empty text is its end id alone. Null document ids come first; rows that
    repeat an id lie next to each other. Other columns are ignored, and an empty table
    gives a file without chunks.
    """
    def run(batches):
        encoder, part, chunk = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def packed():
            planes, ends = shuffle_planes(np.concatenate(ids))
            row = {"part": part, "chunk": chunk, "n_ids": size, "planes": planes, "plane_ends": ends,
                   "doc_ids": docs, "doc_lengths": [len(x) for x in ids]}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc, x in zip(batch.column("doc_id").to_pylist(), encode_all(encoder, batch.column("text").to_pylist())):
                docs.append(doc)
                ids.append(np.append(x, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= CHUNK_IDS:
                    yield packed()
                    chunk, docs, ids, size = chunk + 1, [], [], 0
        if docs:
            yield packed()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("planes", pa.binary()),
                        ("plane_ends", longs), ("doc_ids", longs), ("doc_lengths", longs)])
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, CHUNK_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) from the files."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unshuffle_planes(row["planes"], row["plane_ends"])
                ends = np.cumsum([0, *row["doc_lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["ids_before"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "start", "ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row for each chunk of a quarter of a million ids: parts are summed first, then chunks within a part.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    places = (chunks.select("part", "chunk", within.alias("within")).join(parts, "part")
              .select("part", "chunk", (F.col("before_part") + F.col("within")).alias("ids_before")))
    return chunks.join(places, ["part", "chunk"]).mapInArrow(run, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum as read back from the stored token ids."""
    path = scratch_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path,
                 os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
