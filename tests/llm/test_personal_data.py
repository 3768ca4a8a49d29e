"""Personal data found by anchors against plain patterns over the whole text."""

from __future__ import annotations

import random
import re

from entiflow.llm.personal_data import BASE_KINDS, find_spans, luhn, mask, mask_personal_data, personal_spans
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_kinds_match_plain_patterns():
    rng = random.Random(5)
    # Made-up fragments that look like personal data, in any order.
    parts = ["@", ".", "+", "1", "23", "4111 1111 1111 1111", "10.0.0.1", "a.b", "x@y.z", " ", "-", "(", ")", "٣",
             "://", "+49 (30) 123-4567", "token=", "\n", "256.1.1.1", "00000001.2.3.4", "5500-0000-0000-0004", "é", "me@"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == plain_spans(text), text


def test_cues_and_addresses_with_logins():
    # Invented credentials and numbers.
    text = "see ftp://bob:hunter2@host.example, account no: DE12345678, api_key = 'abcd1234efgh5678' and token ring"
    found = {kind: text[a:b] for kind, a, b in find_spans(text)}
    assert found["login"] == "bob:hunter2"
    assert found["account"] == "DE12345678"
    assert found["secret"] == "abcd1234efgh5678"
    assert len([s for s in find_spans(text) if s[0] == "secret"]) == 1


def test_values_are_covered_to_their_end():
    # Invented credentials and numbers.
    key, password = "aB3/" * 225, "x7" * 200
    text = f"token={key} at https://{'u' * 90}:{password}@host.example"
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k != "email"] == [("secret", key), ("login", f"{'u' * 90}:{password}")]
    assert mask(text, find_spans(text)) == "token=<secret> at https://<login>"
    for number in ("DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
                   "gb29 nwbk 6016 1331 9268 19", "123 45 6789", "12345678"):
        for rest in ("", ".", " was closed", " 2024-05-01", " 3rd time", " 12.50 paid"):
            text = f"IBAN: {number}{rest}"
            assert [text[a:b] for k, a, b in find_spans(text) if k == "account"] == [number], text


def test_secrets_in_all_their_forms():
    # Invented credentials, each with the part that must go.
    for text, secret in [
            ("password: hunter2", "hunter2"), ("Password = 'correct horse battery'", "correct horse battery"), ("pwd=x7!", None),
            ("secret_key: 9f8e7d6c5b", "9f8e7d6c5b"), ("client_secret: Zx81-abc", "Zx81-abc"), ("api-key: 12ab34cd56", "12ab34cd56"),
            ('{"api key": "k-123456789", "id": 5}', "k-123456789"), ("Authorization: Bearer eyJhbGciOi.J9.x_1-", "eyJhbGciOi.J9.x_1-"),
            ("send Bearer 0123456789abcdef~+/ on", "0123456789abcdef~+/"), ("token=abcdefghijkl12$restOfSecret99, then", "abcdefghijkl12$restOfSecret99"),
            ("the password: please ask", None), ("a token: 12 coins", None), ("bearer of the news in 2024", None), ("secret: nobody knows", None)]:
        assert [text[a:b] for k, a, b in find_spans(text) if k == "secret"] == ([secret] if secret else []), text
    assert [s[0] for s in find_spans("my account number is 12345678")] == ["account"]


def test_long_texts_take_linear_time():
    for text in ("token=" * 70_000, "1ssn " * 80_000, "ssn 1-" * 70_000, "://a:" * 80_000, "ssn: " + "1A " * 130_000,
                 "bearer " * 60_000, "secret: " * 50_000):
        assert len(find_spans(text)) <= 1
    assert len(find_spans("pwd='" * 80_000)) == 40_000
    for text in ("a" * 400_000 + "@", "1" * 400_000, "1 " * 200_000, "+1" + " " * 400_000, "1.1." * 100_000, "a@" * 200_000):
        assert [s for s in find_spans(text) if s[0] == "email"] == []


def test_masking():
    assert mask("to a@b.co now", [("email", 3, 9)]) == "to <email> now"
    assert mask("0123456789", [("card", 1, 6), ("phone", 4, 8)]) == "0<card>89"


def test_odd_tables(spark):
    docs = documents(spark, [*ODD_TEXTS, "write to a@b.co"])
    spans = {r.doc_id: r.spans for r in personal_spans(docs).collect()}
    assert len(spans) == len(ODD_TEXTS) + 1 and [tuple(s) for s in spans[len(ODD_TEXTS)]] == [("email", 9, 15)]
    masked = mask_personal_data(docs)
    assert masked.schema == docs.schema
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[1] == "" and texts[len(ODD_TEXTS)] == "write to <email>"
    clash = spark.createDataFrame([(None, "a@b.co", "x"), (None, "a@b.co", "x"), (1, None, None)], "doc_id long, text string, spans string")
    assert sorted(len(r.spans) for r in personal_spans(clash).collect()) == [0, 1, 1]
    assert sorted(r.text or "" for r in mask_personal_data(clash).collect()) == ["", "<email>", "<email>"]
    empty = spark.createDataFrame([], SCHEMA)
    assert personal_spans(empty).count() == mask_personal_data(empty).count() == 0
