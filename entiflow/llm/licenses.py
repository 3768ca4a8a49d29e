"""Licence notices in documents, by likeness to template texts.

Texts are normalised to lower-case words of letters, so versions and punctuation don't
matter, nor do line breaks. Templates are short notices, the usual file headers and whole
licence texts. A template is compared with windows of words anywhere in a text by the Dice
coefficient of their word bigrams. One walk over the bigrams that both have finds the
windows, and most documents have too few of a template's bigrams to be walked at all.
Everything is computed by built-in functions inside a document's row.

Some licences differ in a word: the Affero licence from the General Public License, and a
notice without derivatives from one with them. So a window must also hold the same telling
words as its template. A licence that isn't listed gets no name rather than a wrong one.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.tables import read_table

#: Usual short notices of common licences.
TEMPLATES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3",
             "Released under the GNU Affero General Public License"],
    "Apache": ["Licensed under the Apache License, Version 2.0"],
    "BSD": ["Use of this source code is governed by a BSD-style license", "Released under the BSD License"],
    "CC BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "Released under the GNU General Public License"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}
#: How source files name their licence in one line.
IDENTIFIERS = {"AGPL": "AGPL-3.0", "Apache": "Apache-2.0", "BSD": "BSD-3-Clause", "CC BY": "CC-BY-4.0", "CC BY-NC": "CC-BY-NC-4.0",
               "CC BY-NC-ND": "CC-BY-NC-ND-4.0", "CC BY-NC-SA": "CC-BY-NC-SA-4.0", "CC BY-ND": "CC-BY-ND-4.0", "CC BY-SA": "CC-BY-SA-4.0",
               "GPL": "GPL-3.0", "LGPL": "LGPL-3.0", "MIT": "MIT", "MPL": "MPL-2.0"}
#: Words that only go on a licence's name, and all words that tell licences apart.
ENDINGS = ("nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike")
TELLING = (*ENDINGS, "affero", "agpl", "apache", "bsd", "gnu", "gpl", "lesser", "lgpl", "library", "mit", "mozilla", "mpl")
#: Whole licence texts and file headers; the first word of a file's name is the licence.
TEXTS = Path(__file__).with_name("license_texts")
MIN_DICE = 0.8


def all_templates() -> dict[str, list[str]]:
    """Short notices, file headers and licence texts by licence."""
    out = {name: [*texts, f"SPDX-License-Identifier: {IDENTIFIERS[name]}"] for name, texts in TEMPLATES.items()}
    for file in sorted(TEXTS.glob("*.txt")):
        out.setdefault(file.stem.split(" ")[0], []).append(file.read_text())
    return out


def telling_words(text: str) -> list[str]:
    """The words of a text that tell licences apart, sorted."""
    return sorted(set(re.findall(r"[^\W\d_]+", text.lower())) & set(TELLING))


def bigrams(text: str) -> list[str]:
    """The word bigrams of a normalised template, in order."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def template_bigrams(text: str) -> set[str]:
    """The distinct word bigrams of a normalised template."""
    return set(bigrams(text))


def line_words(text: Column) -> Column:
    """The normalised words of every line."""
    normal = F.regexp_replace(F.lower(text), r"[^\p{L}\n]+", " ")
    return F.transform(F.split(normal, "\n"), lambda line: F.array_remove(F.split(line, " "), ""))


def _among(pairs: set[str] | tuple[str, ...]) -> str:
    return ", ".join(f"'{p}'" for p in sorted(pairs))


def _windows(name: str, text: str, least: float) -> str:
    """SQL for the windows of ``hits`` that are alike enough to a template and hold the same telling words.

    Dice is ``least`` or more where twice the shared bigrams less ``least`` for each bigram of
    the window come to ``least`` for each of the template. A window is given up when this
    sum falls to zero, and ends when it is alike enough and as long as the template.
    """
    pairs, telling = bigrams(text), ", ".join(f"'{w}'" for w in telling_words(text))
    need = f"{least * len(pairs) - 1e-9!r}D"
    rest = f"a.sum - {least}D * (h.at - a.last - 1)"
    done = f"a.best >= {need}"
    found = (f"IF({done}, array_append(a.found, named_struct('license', '{name}', 'start', a.start, 'end', a.end, 'excess', a.best - {need}, "
             f"'likeness', least(1D, (a.best + {least}D * (a.end - a.start + 1)) / (a.end - a.start + 1 + {len(pairs)})))), a.found)")
    none = "CAST(array() AS array<struct<license:string,start:int,end:int,excess:double,likeness:double>>)"
    first = f"named_struct('sum', 0D, 'start', 0, 'last', -1, 'best', 0D, 'end', 0, 'found', {none})"
    gain = f"{2 - least!r}D"
    begin = f"named_struct('sum', {gain}, 'start', h.at, 'last', h.at, 'best', {gain}, 'end', h.at, 'found', {found})"
    go_on = (f"named_struct('sum', {rest} + {gain}, 'start', a.start, 'last', h.at, 'best', greatest(a.best, {rest} + {gain}), "
             f"'end', IF({rest} + {gain} >= a.best, h.at, a.end), 'found', a.found)")
    own = f"filter(hits, h -> h.pair IN ({_among(set(pairs))}))"
    fewest = len(set(pairs)) * least / (2 - least) - 1e-9
    walk = f"aggregate({own}, {first}, (a, h) -> IF({rest} <= 0 OR {done} AND h.at - a.start >= {len(pairs)}, {begin}, {go_on}), a -> {found})"
    held = f"array_sort(array_distinct(filter(slice(words, x.start + 1, x.end - x.start + 2), w -> w IN ({_among(TELLING)}))))"
    same = f"{held} = CAST(array({telling}) AS array<string>) AND NOT coalesce(get(words, x.end + 2) IN ({_among(ENDINGS)}), false)"
    walk = f"filter({walk}, x -> {same})"
    return f"CASE WHEN size(hits) >= {fewest!r}D AND size(array_distinct({own}.pair)) >= {fewest!r}D THEN {walk} ELSE {none} END"


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, least: float = MIN_DICE) -> DataFrame:
    """The documents with ``licenses``: for every licence notice its name, the line (from 0) where it begins and its likeness.

    Where notices overlap, the one that shares most with its template counts, the first by
    name among equals. Null and empty texts have none. Repeated rows give repeated results,
    and a column already called ``licenses`` is replaced.
    """
    known = [(name, t) for name, texts in sorted((templates or all_templates()).items()) for t in texts]
    out = documents.select(F.struct(*(F.col(c) for c in documents.columns if c != "licenses")).alias("row"),
                           line_words(F.coalesce("text", F.lit(""))).alias("lines")).withColumn("words", F.flatten("lines"))
    out = out.withColumn("hits", F.expr(
        "filter(transform(words, (w, i) -> named_struct('at', i, 'pair', concat_ws(' ', w, get(words, i + 1)))), "
        f"h -> h.pair IN ({_among(set().union(*(bigrams(t) for _, t in known)))}))"))
    out = out.withColumn("found", F.expr(f"flatten(array({', '.join(_windows(name, t, least) for name, t in known)}))"))
    line = "aggregate(lines, named_struct('n', 0, 'line', 0), (a, l) -> named_struct('n', a.n + size(l), 'line', a.line + IF(a.n + size(l) <= x.start, 1, 0)), a -> a.line)"
    best = ("filter(found, (x, i) -> NOT exists(transform(found, (y, k) -> k != i AND y.start <= x.end AND x.start <= y.end "
            "AND (y.excess > x.excess OR y.excess = x.excess AND k < i)), b -> b))")
    return out.select("row.*", F.expr(
        f"transform(array_sort({best}, (a, b) -> a.start - b.start), x -> named_struct('license', x.license, 'line', {line}, 'likeness', x.likeness))")
        .alias("licenses"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
