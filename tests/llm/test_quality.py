"""Quality rules and licence notices against plain code."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from entiflow.llm import licenses, quality
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, words


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    own = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(own) < 10 or 100 * len(covered) > 20 * len(own))


def prose(rng: random.Random) -> str:
    return ". ".join(" ".join(rng.choice(["the", "of", "and", words(rng, 1)]) for _ in range(12)) for _ in range(12))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    line = words(rng, 9)
    repeated = ["\n".join([line, words(rng, 20 * k), line, line + " x"]) for k in range(6)]
    odd = [" | ".join(words(rng, 1).upper() for _ in range(150)), "1234 5678 " * 40, "%%% ".join(words(rng, 1) for _ in range(150))]
    return [*(t for t in ODD_TEXTS if len(t or "") < 9000), *repeated, *odd, *(prose(rng) for _ in range(40))]


def test_counts_and_verdicts(spark, texts):
    rated = {r.document.doc_id: r for r in quality.rate_documents(documents(spark, texts)).collect()}
    assert len(rated) == len(texts)
    for i, text in enumerate(texts):
        r = rated[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), text
        assert not (r.kept and r.base_failed)
    assert all(rated[i].kept for i in range(len(texts) - 40, len(texts)))
    assert not any(rated[i].kept for i in range(len(texts) - 43, len(texts) - 40))
    kept = quality.keep_good_documents(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {i for i in rated if rated[i].kept}


def test_huge_documents_weigh_as_much_as_others(spark):
    table = documents(spark, ["aa " * 1_100_000, "bb " * 10])
    found = quality.language_references(table).first()
    assert found.common == ["aa", "bb"] and found.word_shares == pytest.approx([0.5, 0.5, 0])


def test_small_languages_are_judged_by_all_documents(spark):
    rng = random.Random(12)
    junk = " | ".join(words(rng, 1).upper() for _ in range(150))
    # "incomprehensibly" is long and common.
    texts = [prose(rng) + " incomprehensibly" * (i % 3) for i in range(60)]
    rows = [*((i, t, "en") for i, t in enumerate(texts)), (60, junk, "xx"), (61, prose(rng), "yy"), (62, junk + " ONE", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = {r.document.doc_id: r for r in quality.rate_documents(table).collect()}
    assert [rated[i].kept for i in (60, 61, 62)] == [False, True, False]
    assert all(r.kept or r.base_failed for i, r in rated.items() if i not in (60, 62))
    found = {r.reference_lang: r for r in quality.language_references(table).collect()}
    assert "incomprehensibly" in found["en"].common and found["xx"].common == found["yy"].common == found[None].common


def test_distance(spark):
    from pyspark.sql import functions as F

    rows = [([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [0.5, 0.5])]
    got = spark.createDataFrame(rows, "p array<double>, q array<double>").select(
        quality.js_distance(F.col("p"), F.col("q")).alias("d")).collect()
    assert got[0].d == pytest.approx(0) and got[1].d == pytest.approx(1)
    # p against the middle (0.75, 0.25), and q against it.
    middle = (math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)) / 2
    assert got[2].d == pytest.approx(math.sqrt(middle))


def test_odd_tables(spark):
    clash = "doc_id long, text string, lang string, words string, kept string, licenses string, rest string"
    rows = [(None, "a b c", None, "x", "y", "z", "r"), (1, None, None, None, None, None, None), (1, None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, clash)
    assert quality.rate_documents(table).count() == 3
    assert quality.keep_good_documents(table).schema == table.schema
    assert licenses.find_licenses(table).count() == 3
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.rate_documents(empty).count() == licenses.find_licenses(empty).count() == 0


def plain_licenses(text: str | None) -> list[tuple]:
    out = []
    for i, line in enumerate((text or "").split("\n")):
        own, best = licenses.template_bigrams(line), (0.0, "")
        for name in sorted(licenses.TEMPLATES):
            for t in licenses.TEMPLATES[name]:
                other = licenses.template_bigrams(t)
                likeness = 2 * len(own & other) / max(1, len(own) + len(other)) * (licenses.telling_words(line) == licenses.telling_words(t))
                best = max(best, (likeness, name), key=lambda b: b[0])
        if best[0] >= licenses.MIN_DICE:
            out.append((best[1], i, round(best[0], 9)))
    return out


def alike_anywhere(text: str | None) -> set[str]:
    """The licences with a template that some window of words is alike enough to, by trying every window."""
    own, out = licenses.bigrams(text or ""), set()
    telling = [set(p.split(" ")) & set(licenses.TELLING) for p in own]
    for name, texts in licenses.all_templates().items():
        for t in texts:
            other = licenses.bigrams(t)
            members = set(other)
            hit = [0, *itertools.accumulate(p in members for p in own)] if len(other) < 200 else [0]
            if any(2 * (hit[j] - hit[i]) >= licenses.MIN_DICE * (j - i + len(other)) - 1e-9
                   and sorted(set().union(*telling[i:j])) == licenses.telling_words(t)
                   and not (j < len(own) and own[j].split(" ")[1] in licenses.ENDINGS) for i, j in itertools.combinations(range(len(hit)), 2)):
                out.add(name)
    return out


def test_licenses_match_plain_comparison(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    notices = [t for own in licenses.TEMPLATES.values() for t in own]
    for _ in range(120):
        notice = rng.choice(notices).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            notice[rng.randrange(len(notice))] = words(rng, 1)
        texts.append("\n".join([words(rng, rng.randint(0, 30)), " ".join(notice), words(rng, 8)]))
    got = {r.doc_id: [(x.license, x.line) for x in r.licenses] for r in licenses.find_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert {(name, line) for name, line, _ in plain_licenses(text)} <= set(got[i]), text
        if len(text or "") < 2000:
            alike = alike_anywhere(text)
            assert {name for name, _ in got[i]} <= alike and bool(got[i]) == bool(alike), text
    assert sum(map(len, got.values())) > 60


def test_licenses_anywhere_in_a_text(spark):
    rng = random.Random(6)
    files = sorted(licenses.TEXTS.glob("*.txt"))
    texts = [f"{words(rng, 40)}\n{f.read_text()}\n{words(rng, 40)}" for f in files]
    texts += [f"{words(rng, 30)}. Released under\n# the MIT License. {words(rng, 30)}", "Released under the MIT License. " * 2]
    got = {r.doc_id: [(x.license, x.line) for x in r.licenses] for r in licenses.find_licenses(documents(spark, texts)).collect()}
    for i, f in enumerate(files):
        assert (f.stem.split(" ")[0], 1) in got[i], f.stem
    assert got[len(files)] == [("MIT", 0)] and got[len(files) + 1] == [("MIT", 0)] * 2


def test_unlisted_licenses_get_no_other_name(spark):
    header = (licenses.TEXTS / "GPL header 3.txt").read_text()
    cases = {"Licensed under CC BY-ND 4.0": "CC BY-ND", "Licensed under CC BY-NC-ND 4.0.": "CC BY-NC-ND", "Licensed under CC BY 4.0": "CC BY",
             "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC BY-NC-ND",
             header: "GPL", header.replace("GNU General", "GNU Affero General"): "AGPL",
             (licenses.TEXTS / "Apache header.txt").read_text().replace("Apache", "Educational Community").replace("apache", "osedu"): None,
             "// SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL", "# SPDX-License-Identifier: Zlib": None, "/* SPDX-License-Identifier: CC-BY-ND-4.0 */": "CC BY-ND"}
    got = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(documents(spark, [f"Some words first.\n{t}\nAnd some more." for t in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [[name] if name else [] for name in cases.values()]
