"""Byte-level encoding, token planes and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest

from entiflow.llm import byte_bpe, packing, token_planes
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, words

TEXTS = [*ODD_TEXTS, *(words(random.Random(i), 5 * i) for i in range(60)), words(random.Random(1), 5000)]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS).cache()


def library_ids(file: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(file))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_bpe_matches_library_and_round_trips(docs):
    import tiktoken

    path = tokenizer_path(byte_bpe.RANK_FILE)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_token_planes_round_trip():
    for n in (0, 1, 5, token_planes.BLOCK_IDS, token_planes.BLOCK_IDS + 3):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert (token_planes.unshuffle_planes(*token_planes.shuffle_planes(ids)) == ids).all()


def test_stored_tokens_are_read_back_in_order(docs, spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_planes.write_tokens(docs, path, tokenizer_path(token_planes.TOKENIZER_FILE))
    rows = sorted(token_planes.read_tokens(spark, path).collect())
    start = 0
    for r, want in zip(rows, library_ids(token_planes.TOKENIZER_FILE), strict=True):
        got = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert (r.start, got) == (start, [*want, token_planes.END_ID]), TEXTS[r.doc_id]
        start += len(got)


def test_packing_keeps_every_piece(docs):
    rows = packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER_FILE)).collect()
    ids = [[*x, packing.END_ID] for x in library_ids("byte_bpe_50k.json")]
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(TEXTS)))
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        at = 0
        for n, r in enumerate(own):
            assert (r.piece, r.start) == (n, at)
            assert r.ids_crc32 == checksum(ids[doc][at:at + r.length])
            at += r.length
        assert at == len(ids[doc]) and len(own) == -(-at // 1024)
        assert all(r.length == 1024 for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * -(-sum(map(len, ids)) // 1024) + 1


def test_best_fit_fills_bins():
    rng = np.random.default_rng(3)
    for n in (0, 1, 500):
        sizes = rng.integers(1, 100, n)
        bins = packing.best_fit(sizes, 100)
        assert (np.bincount(bins, sizes) <= 100).all()
        assert len(np.unique(bins)) <= 1.05 * sizes.sum() / 100 + 1


def test_odd_tables(spark, tmp_path):
    clash = "doc_id long, text string, ids string, decoded string, fill int, shard int, start string"
    odd = spark.createDataFrame([(None, "a b", "x", "y", 1, 2, "z"), (1, None, None, None, None, None, None),
                                 (1, None, None, None, None, None, None)], clash)
    path = tokenizer_path(byte_bpe.RANK_FILE)
    for table, n in ((odd, 3), (spark.createDataFrame([], SCHEMA), 0)):
        assert byte_bpe.decode(byte_bpe.encode(table, path), path).count() == n
        folder = str(tmp_path / f"tokens{n}")
        token_planes.write_tokens(table, folder, tokenizer_path(token_planes.TOKENIZER_FILE))
        assert token_planes.read_tokens(spark, folder).count() == n
        assert packing.pack_documents(table, tokenizer_path(packing.TOKENIZER_FILE)).count() == n
