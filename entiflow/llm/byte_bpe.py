"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

The vocabulary's byte strings are written as a sentencepiece BPE model: every byte is
mapped to one printable character, a piece's score is its negative rank and texts are
not normalised. Sentencepiece then merges in rank order, as the vocabulary demands.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.encoding import SegmentEncoder, blank_words, encode_all
from entiflow.tables import read_table

#: How the vocabulary's tokenizer cuts a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: One printable character for each byte value.
BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte string of every id, from lines of base64 text and rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, filter(bytes.strip, f))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def mapped(data: bytes) -> str:
    """Bytes written with one character each."""
    return data.decode("latin-1").translate(BYTE_CHARS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of the tokens; piece ids equal ranks, the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=mapped(token), score=-float(rank), type=_NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=_UNKNOWN)
    model.trainer_spec.model_type = _BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@cache
def codec(path: str) -> tuple[SegmentEncoder, list[bytes]]:
    """Encoder and decoding table of a rank file; one per Python worker."""
    import regex
    from sentencepiece import SentencePieceProcessor

    tokens = read_ranks(path)
    model = SentencePieceProcessor(model_proto=serialise_model(tokens))
    whole = {mapped(t): [i] for i, t in enumerate(tokens)}
    split = regex.compile(SPLIT_PATTERN).findall

    def encode(segments: list[str]) -> list[list[int]]:
        cut = [[mapped(p.encode()) for p in split(s)] for s in segments]
        # A pre-token that is itself in the vocabulary is one id, whatever merges lead to it.
        rest = list({p for c in cut for p in c if p not in whole})
        ids = dict(zip(rest, model.encode(rest, out_type=int, num_threads=1), strict=True)) if rest else {}
        return [[i for p in c for i in (whole.get(p) or ids[p])] for c in cut]

    return SegmentEncoder(blank_words, encode), tokens


@cache
def rank_file_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes a text to unsigned 32-bit ids, for work in which encoding is only a first step; one per Python worker."""
    import tiktoken

    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(read_ranks(path))})
    return lambda text: library.encode_to_numpy(text, disallowed_special=())


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text, without special tokens.

    A null or empty text has no ids. Repeated rows give repeated results, a null id stays
    null, and other columns of the input are ignored.
    """
    def run(batches):
        encoder, _ = codec(rank_file)
        for batch in batches:
            ids = list(encode_all(encoder, batch.column("text").to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.empty(0, "<u4")]).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``: the bytes that each row's ``ids`` stand for. Null ids count as none."""
    def run(batches):
        token = codec(rank_file)[1].__getitem__
        for batch in batches:
            ids = (x.values.to_numpy().tolist() if x.is_valid else [] for x in batch.column("ids"))
            decoded = pa.array([b"".join(map(token, x)) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digest of the ids of every document, and of the bytes decoded from those ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    out = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
