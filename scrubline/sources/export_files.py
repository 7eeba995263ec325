"""Parse whole CSV export files held as text, each by its own header.

A body is split into records and fields with regular expressions inside the
row that holds it, so parsing is a narrow, shuffle-free projection followed by
an ``explode``: files are spread over tasks as they are read and no file ever
meets another.  Fields are quoted CSV: a quoted field may hold commas, line
breaks and doubled quotes; records end at LF or CRLF outside quotes.

The patterns avoid per-character alternation (``(a|b)*``), which makes Java's
regex engine recurse once per character and overflow on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.rules import RECORD_FIELDS

# One quoted field: quotes around text in which a quote appears only doubled.
# Possessive repeats (*+) keep no way back, so long fields cannot overflow the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Text of an unquoted field: no comma or line end; a carriage return alone is text.
_TEXT = r'(?:[^,\r\n]++|\r(?!\n))'
_UNQUOTED = rf'(?:(?!"){_TEXT}{_TEXT}*+)?+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# A whole record (fields joined by commas) followed by its line end.
RECORD_PATTERN = f"({_FIELD}(?:,{_FIELD})*)(?:\\r?\\n|\\z)"
# Fields inside one record, after a comma is put in front of it: every match
# then starts with its comma and is never empty, so no field is skipped.
FIELD_PATTERN = f',({_QUOTED}|[^,]*)'


def _unquote(token: Column) -> Column:
    """Strip the outer quotes of a quoted field and undouble inner quotes."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(token)


def split_fields(record: Column) -> Column:
    """Array of the unquoted field texts of one CSV record."""
    prefixed = F.concat(F.lit(","), record)
    return F.transform(F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 1), _unquote)


def parse_export_bodies(
    files: DataFrame,
    body: str = "body",
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    defaults: dict[str, str] | None = None,
) -> DataFrame:
    """One row per data record of every body, mapped to ``fields`` by header name.

    A column missing from the header has its text in ``defaults`` or is NULL; a field missing
    from a short record is NULL; surplus fields are dropped; an empty field, quoted or not, is NULL;
    other text is kept exactly.  ``record_no`` counts a file's data records
    from 1.  Empty lines are not records.
    """
    keep = ["file_id"] if keep is None else keep
    fields, defaults = fields or RECORD_FIELDS, defaults or {}
    records = F.filter(F.regexp_extract_all(F.col(body), F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    staged = files.select(*keep, records.alias("_recs"))
    header = split_fields(F.col("_recs")[0])
    with_header = staged.select(
        *keep,
        header.alias("_header"),
        F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_data"),
    )
    exploded = with_header.select(*keep, "_header", F.posexplode("_data").alias("_pos", "_rec"))
    parsed = exploded.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("record_no"), "_header", split_fields(F.col("_rec")).alias("_f")
    )

    def field(name: str) -> Column:
        idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        value = F.when(idx > 0, F.try_element_at(F.col("_f"), F.when(idx > 0, idx)))
        value = F.when(value != "", value)
        return F.when(idx == 0, defaults[name]).otherwise(value) if name in defaults else value

    return parsed.select(*keep, "record_no", *[field(n).alias(n) for n in fields])


def parse_extract_files(files: DataFrame) -> DataFrame:
    """``(file_id, record_no, 15 fields)`` for every record of every export file."""
    return parse_export_bodies(files, keep=["file_id"])


def parse_extract_files_query(spark, folder: str):
    """Records of every export file in the ``extract_files`` table of ``folder``."""
    from scrubline.sources.tables import extract_files

    return parse_extract_files(extract_files(spark, folder))
