"""Licence signatures against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter

from odd_rows import SCHEMA, documents, empty, texts

from scrubline.llm.licenses import PHRASES, find_licenses, signature_rules

# Licence lines made up for this test from well-known wordings.
LINES = [
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0. See the MIT-License", "GPLv3 or GPL 2.0",
    "This is licensed under the GNU General Public License, version 3. General public license!", "Licensed under CC BY-NC 4.0.",
    "mit license mit license", "submit license", "gnu lesser general public license v2.1 and the BSD 3-clause license",
    "MIT\nLicense. Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
]
# Joined spellings, each alone in its text, with the label it must get.
JOINED = {
    "GPL3": "gpl-3.0", "GPLv3 only": "gpl-3.0", "GPL2": "gpl-2.0", "GPLv2": "gpl-2.0", "LGPLv3": "lgpl-3.0", "LGPL3": "lgpl-3.0",
    "LGPLv2.1": "lgpl-2.1", "LGPL2.1": "lgpl-2.1", "LGPLv2.0": "lgpl-2.0", "AGPLv3": "agpl-3.0", "AGPL3": "agpl-3.0",
    "MPLv2": "mpl-2.0", "MPL2.0": "mpl-2.0", "MPLv1.1": "mpl-1.1",
}


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    padded = f" {' '.join(words)} "
    base = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split())
    hits = [(padded[: m.start()].count(" ") - 1, m[0].count(" ") + 1, rank, label)
            for label, rank, _, pattern in signature_rules() for m in re.finditer(pattern, padded)]
    kept = []
    for s, n, rank, label in sorted(hits, key=lambda h: (h[0], -h[1], -h[2], h[3])):
        if not any(a <= s and a + b >= s + n and r >= rank for a, b, r, _ in kept):
            kept.append((s, n, rank, label))
    labels = sorted({b[1] for b in base} | {k[3] for k in kept})
    return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
            ",".join(sorted({b[1] for b in base})), ",".join(labels), max((k[2] for k in kept), default=0) / 3, tuple(kept))


def test_signatures(spark):
    lines = [(300 + i, f"Some words. {x} The end", "en", "a", 1, 1, "x", 1) for i, x in enumerate([*LINES, *JOINED, " ".join(LINES * 40)])]
    docs = documents(spark).union(spark.createDataFrame(lines, SCHEMA))
    got = Counter((*r[:-1], tuple(map(tuple, r.detections or []))) for r in find_licenses(docs).collect())
    assert got == Counter((i, *brute(t)) for i, t, *_ in texts(docs))
    assert find_licenses(empty(spark)).isEmpty()


def test_joined_spellings(spark):
    rows = [(i, f"This part is {x}, the rest is not.", "en", "a", 1, 1, "x", 1) for i, x in enumerate(JOINED)]
    got = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(JOINED))] == list(JOINED.values())


def spellings(parts):
    """Texts that a parsed pattern matches: each choice taken, each repeated part at its least and once more."""
    texts = {""}
    for kind, value in parts:
        kind = str(kind)
        if kind == "LITERAL":
            ways = {chr(value)}
        elif kind == "IN":
            ways = {chr(v) if str(k) == "LITERAL" else "7" for k, v in value}
        elif kind == "BRANCH":
            ways = set().union(*map(spellings, value[1]))
        elif kind == "SUBPATTERN":
            ways = spellings(value[-1])
        elif kind == "MAX_REPEAT":
            least, most, inner = value
            ways = {x * n for x in spellings(inner) for n in {least, min(least + 1, most)}}
        else:
            assert kind in ("ASSERT", "AT"), kind
            ways = {""}
        texts = {a + b for a in texts for b in ways}
    return texts


def test_every_match_holds_its_keyword_as_a_word():
    assert len(signature_rules()) > 200
    for _, rank, keyword, pattern in signature_rules():
        found = spellings(re._parser.parse(pattern))
        assert rank in (1, 2, 3) and all(re.search(pattern, f" {x} ") for x in found)
        assert all(keyword in x.split() for x in found), (keyword, pattern)
