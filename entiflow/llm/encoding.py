"""Tokenising texts segment by segment with a memory of segments seen before.

Natural text repeats its words, and the tokenizers used here never merge across the
segments cut below, so the ids of a text are those of its segments in order. A bounded
memory of segments saves most of the tokenizer's work and changes no id.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

from entiflow.llm.words import slices

#: White space as the tokenizers' split patterns understand it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the blank before it, or white space up to the last blank before a word.
_BLANK_WORDS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
_BARE_WORDS = re.compile(rf"[^{WHITE}]+")
_BLANK_RUN = re.compile(r"\0| (?:\s|\Z)")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


def blank_words(text: str) -> list[str]:
    """Segments for tokenizers that keep white space: each begins at a blank before a word."""
    if _BLANK_RUN.search(text):
        return _BLANK_WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def bare_words(text: str) -> list[str]:
    """Segments for tokenizers that drop white space: the words alone."""
    return _BARE_WORDS.findall(text) if _SEPARATORS.search(text) else text.split()


REMEMBERED = 400_000
MOST_CHARS = 40


class SegmentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode`` turns a list of segments into a list of id sequences. Segments of over
    ``MOST_CHARS`` characters are encoded but not remembered, and the memory starts anew
    at ``REMEMBERED`` segments, so it stays below some 100 MB.
    """

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[list[str]], list]):
        self._cut, self._encode, self._known = cut, encode, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        new = list(set().union(*cut).difference(self._known))
        ids = {s: array("I", x).tobytes() for s, x in zip(new, self._encode(new), strict=True)} if new else {}
        if len(self._known) + len(ids) > REMEMBERED:
            self._known = {s: self._known[s] for s in set().union(*cut).intersection(self._known)}
        self._known.update(ids)
        out = [b"".join(map(self._known.__getitem__, c)) for c in cut]
        for s in ids:
            if len(s) > MOST_CHARS:
                del self._known[s]
        return out


def encode_all(encoder: Callable[[list[str]], list[bytes]], texts) -> Iterator[np.ndarray]:
    """The ids of each text; a missing text counts as empty. Works on about a megabyte at a time."""
    texts = [t if isinstance(t, str) else "" for t in texts]
    for part in slices(texts):
        for ids in encoder(texts[part]):
            yield np.frombuffer(ids, "<u4")


#: Lower-case letters and digits among the characters up to U+017F, as Unicode has them.
_LETTERS, _DIGITS = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
_LATIN = re.compile(r"[\x01-\u012f\u0131-\u017f]*")
_LATIN_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^{WHITE}{_LETTERS}{_DIGITS}]+")
WORD_END = "</w>"


def printable_bytes() -> dict[str, int]:
    """The byte that each character stands for in tokenizer files: printable ones are themselves, others follow U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class WordEncoder:
    """Encodes texts with a tokenizer file whose vocabulary marks the ends of words.

    Latin texts are lower-cased and cut here, and a zero byte stands for each end. The
    vocabulary then works as plain ranks: a last byte joins its end before all other
    merges. Any other text goes to the library of the file's own format.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._other = SegmentEncoder(
            bare_words, lambda new: [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        byte = printable_bytes()
        special = tokenizer.get_added_tokens_decoder()
        tokens = []
        for text, i in tokenizer.get_vocab().items():
            if i not in special:
                ends = text.endswith(WORD_END) and text != WORD_END
                raw = bytes(byte[c] for c in text.removesuffix(WORD_END if ends else "")) + b"\0" * ends
                tokens.append((not (ends and len(raw) == 2), i, raw))
        tokens.sort()
        self._ids = np.array([i for _, i, _ in tokens], "<u4")
        self._ranks = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                        mergeable_ranks={raw: rank for rank, (_, _, raw) in enumerate(tokens)})

    def __call__(self, texts: list[str]) -> list[bytes]:
        latin = [_LATIN.fullmatch(t) is not None for t in texts]
        others = iter(self._other([t for t, own in zip(texts, latin) if not own]))
        return [self._latin(t) if own else next(others) for t, own in zip(texts, latin)]

    def _latin(self, text: str) -> bytes:
        pieces = _LATIN_PIECES.findall(text.lower())
        return self._ids[self._ranks.encode_to_numpy("\0".join([*pieces, ""]), disallowed_special=())].tobytes()


@cache
def word_encoder(path: str) -> WordEncoder:
    """Encoder of a tokenizer file; one per Python worker."""
    return WordEncoder(path)
