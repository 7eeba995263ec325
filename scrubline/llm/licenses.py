"""Licence statements in texts, found by ordered signature rules.

The rules stand in ``license_rules.txt``: each has a label, a rank, a keyword and a
regular expression over lower-cased words.  A text's words are first compared with all
keywords, and only the rules whose keyword it holds are tried.  Where detections
overlap, one that lies within another of the same or a higher rank is dropped.  All of
it runs as column expressions inside one scan, without a shuffle.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.common import lower_ascii, read_table

# Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
RANKS = 3

_SPACES = "(length({0}) - length(replace({0}, ' ', '')))"
# Word positions of all matches of r.pattern: the words before a match are the spaces before it.
_MATCHES = f"""
aggregate(
  zip_with(split(padded, r.pattern, -1), regexp_extract_all(padded, r.pattern, 0), (g, h) -> named_struct('gap', g, 'hit', h)),
  named_struct('at', -1, 'found', cast(array() AS array<struct<start: int, size: int, rank: int, label: string>>)),
  (acc, x) -> named_struct(
    'at', acc.at + {_SPACES.format('x.gap')} + coalesce({_SPACES.format('x.hit')}, 0),
    'found', if(x.hit IS NULL, acc.found, array_append(acc.found, named_struct(
      'start', acc.at + {_SPACES.format('x.gap')}, 'size', {_SPACES.format('x.hit')} + 1, 'rank', r.rank, 'label', r.label)))),
  acc -> acc.found)"""
# In order of their start, longest and highest first, a detection lies within an earlier
# one if that reaches at least as far.  reach holds the furthest end for each least rank.
_OUTERMOST = f"""
aggregate(
  array_sort(hits, (a, b) -> CASE
    WHEN a.start <> b.start THEN a.start - b.start WHEN a.size <> b.size THEN b.size - a.size
    WHEN a.rank <> b.rank THEN b.rank - a.rank WHEN a.label < b.label THEN -1 WHEN a.label > b.label THEN 1 ELSE 0 END),
  named_struct('reach', array_repeat(-1, {RANKS}), 'kept', cast(array() AS array<struct<start: int, size: int, rank: int, label: string>>)),
  (acc, x) -> if(acc.reach[x.rank - 1] >= x.start + x.size, acc, named_struct(
    'reach', transform(acc.reach, (end, i) -> if(i < x.rank, greatest(end, x.start + x.size), end)),
    'kept', array_append(acc.kept, x))),
  acc -> acc.kept)"""


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


@cache
def signature_rules() -> list[tuple[str, int, str, str]]:
    """(label, rank, keyword, pattern) of each rule, in the file's order."""
    lines = Path(__file__).with_name("license_rules.txt").read_text(encoding="utf-8").splitlines()
    rules = [line.split("|", 3) for line in lines if line and not line.startswith("#")]
    return [(label, int(rank), keyword, _whole_words(pattern)) for label, rank, keyword, pattern in rules]


def _rules_column() -> Column:
    names = ("label", "rank", "keyword", "pattern")
    return F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, rule))) for rule in signature_rules()))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and signatures in each row's text.

    Returns doc_id, n_words, the places of PHRASES (``n_base``, ``first_word``, ``last_word``,
    ``base_labels``), the surviving ``detections`` with their start and size in words,
    all ``labels``, and a ``score``: the highest rank found, from 0 to 1.  A NULL text
    counts as empty, and repeated rows are repeated.
    """
    keywords = F.array(*(F.lit(k) for k in sorted({rule[2] for rule in signature_rules()})))
    separators = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
    plain = F.trim(F.regexp_replace(lower_ascii(F.coalesce("text", F.lit(""))), separators, " "))
    base = F.lit(_whole_words("|".join(PHRASES)))
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    words = docs.select("doc_id", plain.alias("plain")).withColumns({
        "padded": F.concat(F.lit(" "), "plain", F.lit(" ")),
        "n_words": F.when(F.col("plain") == "", 0).otherwise(spaces(F.col("plain")) + 1).cast("long"),
        "present": F.array_intersect(F.split("plain", " "), keywords),
    })
    tried = words.withColumns({
        "rules": F.when(F.size("present") > 0, F.filter(_rules_column(), lambda r: F.array_contains("present", r["keyword"]))),
        "phrases": F.when(F.contains("plain", F.lit("license")), F.regexp_extract_all("padded", base, F.lit(0))),
        "gaps": F.when(F.contains("plain", F.lit("license")), F.split("padded", base, -1)),
    })
    found = tried.withColumn("hits", F.expr(f"flatten(transform(rules, r -> {_MATCHES}))")).withColumn(
        "detections", F.expr(_OUTERMOST))
    named = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    own = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: named[p])))
    any_base = F.size("phrases") > 0
    labels = F.array_sort(F.array_union(F.coalesce(own, F.array()), F.coalesce(F.col("detections")["label"], F.array())))
    last = F.element_at("gaps", -1)
    return found.select(
        "doc_id", "n_words",
        F.when(any_base, F.size("phrases")).otherwise(0).cast("long").alias("n_base"),
        F.when(any_base, spaces(F.element_at("gaps", 1)) - 1).cast("long").alias("first_word"),
        F.when(any_base, F.col("n_words") - spaces(last) - spaces(F.element_at("phrases", -1))).cast("long").alias("last_word"),
        F.coalesce(F.array_join(own, ","), F.lit("")).alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.col("detections")["rank"]) / RANKS, F.lit(0.0)).alias("score"),
        "detections",
    )


def license_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    return find_licenses(read_table(spark, folder)).drop("detections")
