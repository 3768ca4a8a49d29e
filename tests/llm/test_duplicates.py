"""Repeated passages and SimHash groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from entiflow.llm import repeats, simhash
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, words


def plain_removal(texts: list[str | None], window: int) -> list[list[str]]:
    """Words of each text that no earlier text's window covers."""
    first, out = {}, []
    cut = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    for i, own in enumerate(cut):
        for a in range(len(own) - window + 1):
            first.setdefault(tuple(own[a:a + window]), i)
    for i, own in enumerate(cut):
        gone = {a + j for a in range(len(own) - window + 1) if first[tuple(own[a:a + window])] < i for j in range(window)}
        out.append([w for j, w in enumerate(own) if j not in gone])
    return out


def repeated_texts() -> list[str | None]:
    rng = random.Random(8)
    passages = [words(rng, n) for n in (49, 50, 51, 75, 130, 400)]
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for _ in range(80):
        texts.append("\n".join(rng.choice([words(rng, rng.randint(0, 60)), rng.choice(passages)]) for _ in range(rng.randint(1, 6))))
    return [*texts, texts[-1], texts[-1]]


def test_repeats_match_brute_force(spark):
    texts = repeated_texts()
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, kept in enumerate(plain_removal(texts, 50)):
        assert re.findall(r"[^ \t-\r]+", got[i].text or "") == kept
        assert got[i].n_words - got[i].n_removed == len(kept)
        if not got[i].n_removed:
            assert got[i].text == texts[i]
    assert sum(r.n_removed for r in got.values()) > 5000


def test_repeats_of_odd_tables(spark):
    long = words(random.Random(1), 80)
    clash = "doc_id long, text string, shared string, n_words string, hashes string"
    rows = [(None, long, "s", "n", "h"), (3, long, None, None, None), (3, long, None, None, None), (4, long, "a", "b", "c")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, clash))
    assert got.columns == ["doc_id", "text", "shared", "hashes", "n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (3, 0), (3, 0), (4, 80)]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(points: list[int], bits: int) -> list[int]:
    p = np.array(points, np.uint64)
    label = np.arange(len(p))
    close = np.bitwise_count(p[:, None] ^ p) <= bits
    while True:
        new = np.array([label[row].min() for row in close])
        if (new == label).all():
            return label.tolist()
        label = new


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = [words(rng, 300) for _ in range(12)]
    texts = [*ODD_TEXTS]
    for _ in range(150):
        own = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 12)):
            own[rng.randrange(len(own))] = "new"
        texts.append(" ".join(own).title())
    want = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == want
    groups = smallest_reachable(want, 3)
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert len(ODD_TEXTS) < len(set(groups)) < len(texts)
    kept = simhash.keep_one_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_tree_links_all_close_points():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    for flips in (1, 3, 12, 64):
        points = centre[rng.integers(0, 4, 1500)]
        for _ in range(flips):
            points = points ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
        points = np.unique(points)
        got = simhash.smallest_linked(len(points), *simhash.close_links(points, 3))
        assert got.tolist() == smallest_reachable(points.tolist(), 3)


def test_groups_of_odd_tables(spark):
    clash = "doc_id long, text string, fingerprint string, component_id string, id string"
    rows = [(None, "a b c d", "f", "c", "i"), (2, "a b c d", None, None, None), (2, "a b c d", None, None, None), (None, None, "x", "y", "z")]
    table = spark.createDataFrame(rows, clash)
    got = sorted(((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(table).collect()), key=repr)
    assert got == sorted([(-1, 2), (2, 2), (2, 2), (-1, None)], key=repr)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    rows = [(None, "alone without an id"), (1, "the first text"), (1, "the first text"), (1, "quite another story here"),
            (None, "a pair of words"), (5, "a pair of words")]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted({*rows[:4], rows[5]}, key=repr)
