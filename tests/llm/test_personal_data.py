"""Personal data against plain patterns.  All addresses and numbers are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from odd_rows import documents, empty

from scrubline.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def brute_force(text):
    """The spans that are always reported, by the plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda m: 12 <= len(digits(m)) <= 19 and brute_luhn(digits(m)),
        "phone": lambda m: 9 <= len(digits(m)) <= 15,
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if fits[kind](m)]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def always(text):
    return [(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text) if s["kind"] in pii.ALWAYS]


def test_random_texts_match_the_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "B9", "@", "@", ".", "-", " ", "+", "+1", "(", ")", "255", "256", "1.2.3.4", "@x.org", "é", "0", "00", "\n", "_%",
              "4111 1111 1111 1111", "5500-0000-0000-0004", "٣", "12"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert always(text) == brute_force(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 400_000, "1" * 400_000, "@a.b" * 100_000, "+1" * 200_000, "A1" * 200_000, "1." * 200_000, "a@" * 200_000):
        pii.find_spans(text)


def kinds(text):
    return [(s["kind"], text[s["start"] : s["end"]]) for s in pii.find_spans(text)]


def test_checks_and_words_nearby_decide():
    assert kinds("IBAN DE89 3704 0044 0532 0130 00 AND more") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds("her ssn is 123-45-6789") == [("ssn", "123-45-6789")] and kinds("part 123-45-6789") == []
    assert kinds("Call (293) 555-9179 now") == [("tel", "(293) 555-9179")] and kinds("Order (293) 555-9179 now") == []
    score = lambda text: pii.find_spans(text)[0]["score"]
    assert score("order 4111111111111111") < score("4111111111111111") < score("visa card 4111111111111111")


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "Mail é a@b.org or +1 (293) 555-9179!"), (2, None), (3, "")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in pii.redact(docs).collect()} == {1: "Mail é <email> or <phone>!", 2: None, 3: ""}


def test_query_over_odd_documents(spark, monkeypatch):
    extra = [(200, "x@y.org 10.0.0.1 and 10.0.0.256", "en", "a", 1, 1, "x", 2), (201, "é" * 70_000 + " a@b.cd", "en", "a", 1, 1, "x", 2)]
    docs = documents(spark).unionByName(spark.createDataFrame(extra, documents(spark).schema))
    monkeypatch.setattr(pii, "read_table", lambda spark, folder: docs)
    want = []
    for row in docs.collect():
        spans = brute_force(row.text or "")
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want.append((row.doc_id, *(sum(s[0] == k for s in spans) for k in PLAIN), digest))
    assert Counter(tuple(r)[:6] for r in pii.personal_data_query(spark, "").collect()) == Counter(want)
    monkeypatch.setattr(pii, "read_table", lambda spark, folder: empty(spark))
    assert pii.personal_data_query(spark, "").isEmpty()
