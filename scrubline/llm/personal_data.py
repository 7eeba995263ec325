"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Each kind has a pattern that finds candidates.  Candidates with a check digit must pass it: Luhn's for
card numbers, mod-97 for bank accounts.  The score starts from how telling the pattern is
and moves with the words around: "call" beside a number makes a telephone more likely,
"order" less.  Email and internet addresses, card numbers and international telephone numbers are
always reported; the other kinds only with a sufficient score and outside of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.common import read_table

# Kinds in the order in which spans with equal starts are listed; the first four are always reported.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "tel"]
ALWAYS = KINDS[:4]
MIN_SCORE = 0.5
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

# All patterns run in linear time: no part of a text is tried again from every place in it.
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# looks ahead only, so that a failed candidate hides no other that starts inside it
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
TEL = re.compile(r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9A-Za-z-])")

# Lengths of bank account numbers by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
    "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MT": 31, "NL": 18,
    "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}

# Score of a confirmed candidate without any telling word beside it.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "tel": 0.2}
STEP = 0.4
# Words that speak for a kind, in English, German, French and Spanish, and words that speak against every number.
FOR = {
    "email": "email mail e-mail contact kontakt correo courriel", "ip": "ip address host server client adresse",
    "card": "card visa mastercard credit karte kreditkarte carte tarjeta",
    "phone": "phone call tel telephone mobile fax telefon handy mobil téléphone portable teléfono móvil",
    "iban": "iban account bank konto compte cuenta", "ssn": "ssn social security taxpayer",
}
FOR = {kind: frozenset(words.split()) for kind, words in FOR.items()}
FOR["tel"] = FOR["phone"]
AGAINST = frozenset("order invoice isbn version serial item part bestellung rechnung commande facture pedido factura".split())
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
# Characters before and behind a candidate whose words count.
BEFORE, BEHIND = 40, 20


def luhn(digits: str) -> bool:
    """Whether the last of ``digits`` is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two digits behind the country of a bank account number are its check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ signs; what lies left of a sign is looked at once."""
    free = 0
    for host in HOST.finditer(text):
        before = text[free : host.start()]
        size = len(before) - len(before.rstrip(LOCAL))
        if size:
            yield host.start() - size, host.end()
        free = host.end() if size else host.start() + 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _account(text: str, start: int, end: int) -> int:
    """The end of the bank account number that starts at ``start``, or 0 if there is none."""
    left = IBAN_LENGTHS.get(text[start : start + 2], 99)
    for at in range(start, end):
        left -= text[at] != " "
        if not left:
            whole = not text[at + 1 : at + 2].isalnum()
            return at + 1 if whole and mod97(text[start : at + 1].replace(" ", "")) else 0
    return 0


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates that pass the checks of their kind, kind by kind."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    for m in IBAN.finditer(text):
        if end := _account(text, *m.span(1)):
            yield "iban", m.start(), end
    yield from (("ssn", *m.span()) for m in SSN.finditer(text))
    yield from (("tel", *m.span()) for m in TEL.finditer(text) if 8 <= len(_digits(m[0])) <= 12)


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = {*WORD.findall(text[max(0, start - BEFORE) : start].lower()), *WORD.findall(text[end : end + BEHIND].lower())}
    score = PRIOR[kind] + STEP * bool(near & FOR[kind]) - STEP * (kind != "email" and bool(near & AGAINST))
    return round(min(1.0, max(0.0, score)), 2)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[dict]:
    """All reported spans of one text in order, in characters, with the end exclusive."""
    found = [(kind, a, b, _score(text, kind, a, b)) for kind, a, b in _candidates(text)]
    kept = [s for s in found if s[0] in ALWAYS]
    others = [s for s in found if s[0] not in ALWAYS and s[3] >= min_score]
    if others:
        taken = bytearray(len(text))
        for _, a, b, _ in kept:
            taken[a:b] = b"x" * (b - a)
        # the others fill the gaps, the surest first
        for span in sorted(others, key=lambda s: -s[3]):
            if not any(taken[span[1] : span[2]]):
                taken[span[1] : span[2]] = b"x" * (span[2] - span[1])
                kept.append(span)
    kept.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "score"), s)) for s in kept]


def personal_data(text: str = "text", min_score: float = MIN_SCORE) -> Column:
    """The spans of personal data in a text column, in order; NULL and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array((find_spans(t.as_py() or "", min_score) for t in texts), pa.list_(kinds), size=len(texts))

    return spans(F.col(text).cast("string"))


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced together by the kind of the first.  A NULL text stays NULL.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((_without(t.as_py(), min_score) for t in texts), pa.string(), size=len(texts))

    return docs.withColumn("text", redacted(F.col("text").cast("string")))


def _without(text: str | None, min_score: float) -> str | None:
    parts, done = [], 0
    for s in find_spans(text or "", min_score):
        if s["start"] >= done:
            parts += [text[done : s["start"]], f"<{s['kind']}>"]
        done = max(done, s["end"])
    return text if text is None else "".join(parts) + text[done:]


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the kinds that are always reported, all spans and their scores."""
    docs = read_table(spark, folder)
    found = docs.select("doc_id", personal_data().alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    always = F.filter("found", lambda s: s["kind"].isin(ALWAYS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ALWAYS), F.sha2(written(always), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
                        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"))
