"""Finding and masking personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes
and words that introduce an identifier. Small parsers then grow each anchor to the
boundaries of an address, number or account and validate it. Text without anchors costs
nothing more than that pass.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
#: Words that introduce an account number, a password, another secret value, and a key behind the word alone.
CUES = {"account": ("account", "acct", "iban", "passport", "ssn"), "password": ("password", "passwd", "pwd", "passphrase"),
        "secret": ("token", "secret", "api_key", "api-key", "api key", "apikey", "secret_key", "secret-key", "access_key", "private_key", "authorization"),
        "bearer": ("bearer",)}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@[A-Za-z0-9])")
#: What stands between a word that introduces a value and the value.
_ASSIGNED = re.compile(r"""["']?\s{0,4}[:=]\s{0,4}(?:(?:bearer|basic)\s{1,4})?""", re.IGNORECASE)
_LEADS = {"account": re.compile(r"(?:\s?(?:no|number|nr)\b)?(?:\sis\b)?[.:#= ]{1,4}", re.IGNORECASE),
          "password": _ASSIGNED, "secret": _ASSIGNED, "bearer": re.compile(r"\s{1,4}")}
#: An account number may go on behind single blanks, in groups of digits and capitals that are no date, time or amount.
_ACCOUNT = re.compile(r"""
    (?:[A-Z]{2}[0-9]{2}\ [A-Z]{4}(?=\ [0-9]) | [A-Z]{0,4}[0-9][A-Z0-9]*+(?:-++[A-Z0-9]++)*+)(?!\w)
    (?-i:\ (?:[A-Z]{4}\ )?(?![0-9]{4}-[0-9]{2}-[0-9]{2})(?=[A-Z]*+[0-9])[A-Z0-9]++(?:-++[A-Z0-9]++)*+(?!\w|[.,:/][0-9]))*+
    """, re.IGNORECASE | re.VERBOSE)
#: A secret goes on to its closing quote, or to the next blank or quote.
_SECRET = re.compile(r"""(?P<quote>["'])(?P<quoted>[^"'\n]++)(?P=quote) | ["']?(?P<plain>[^\s"'<>]++)""", re.VERBOSE)
#: What may follow a value without being part of it.
_PUNCTUATION = ".,;:!?)]}"


def _is_secret(cue: str, value: str, quoted: bool) -> bool:
    """Whether a value looks like a secret and not like the next word of a sentence."""
    digits = sum(map(str.isdigit, value))
    if cue == "password":
        return len(value) >= 4 and (quoted or digits > 0 or any(c in "!@#$%^&*_" for c in value))
    return len(value) >= (8 if cue == "secret" else 16) and digits > 0 and (digits < len(value) or digits >= 16)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


@cache
def anchors():
    """The automaton of all anchors; each gives the kind of parser to try."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for text, parser in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789")]:
        found.add_word(text, parser)
    for kind, cues in CUES.items():
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(form, kind)
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in code points, by start and then in the order of ``KINDS``.

    Spans of a kind don't overlap. A candidate that fails its check is dropped, and the
    search for its kind goes on behind it.
    """
    out = []
    after = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            out.append((kind, start, end))

    for at, anchor in anchors().iter(text):
        if anchor == "digit":
            if at >= after["ip"]:
                if m := _IP.match(text, at):
                    parts = [p.lstrip("0") for p in m[0].split(".")]
                    add("ip", at, m.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))
                else:
                    after["ip"] = _DIGITS.match(text, at).end()
            if at >= after["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                add("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "login":
            if m := _LOGIN.match(text, at + 1):
                add("login", at + 1, m.end())
        # Values have no largest length, so one that holds further anchors must not be read again.
        elif (lead := _LEADS[anchor].match(text, at + 1)) and lead.end() >= after["account" if anchor == "account" else "secret"]:
            if anchor == "account":
                if m := _ACCOUNT.match(text, lead.end()):
                    add("account", m.start(), m.end(), sum(map(str.isdigit, m[0])) >= 6)
            elif m := _SECRET.match(text, lead.end()):
                group = m.lastgroup if m.lastgroup == "plain" else "quoted"
                value = m[group] if group == "quoted" else m[group].rstrip(_PUNCTUATION)
                if _is_secret(anchor, value, group == "quoted"):
                    out.append(("secret", m.start(group), m.start(group) + len(value)))
                after["secret"] = m.end()
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def _with_spans(batches, masked: bool):
    """Adds the spans to each batch, or puts the masked text in place of the text."""
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        texts = batch.column("text").to_pylist()
        spans = [find_spans(t) if t else [] for t in texts]
        if masked:
            column = pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)
        else:
            flat = [{"kind": k, "start": a, "end": b} for s in spans for k, a, b in s]
            ends = [0]
            for s in spans:
                ends.append(ends[-1] + len(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kinds))],
                ["doc_id", "spans"])


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first names the place."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and all ``spans`` of personal data of every whole text.

    Null and empty texts have none. Repeated rows give repeated results, a null id stays
    null, and other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _with_spans(batches, masked=False), f"doc_id long, spans {SPAN_TYPE}")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind; null texts and other columns stay."""
    return documents.mapInArrow(lambda batches: _with_spans(batches, masked=True), documents.schema)


def found_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of personal data in every document, with all places."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return personal_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
