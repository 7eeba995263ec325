"""Quarantine: rejected raw rows with their reason, a payload and an id."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME
from scrubline.functions.rules import RECORD_FIELDS
from scrubline.operators.ordinals import sequence_number

REJECT_COLUMNS = ["reject_id", "raw_data", "reject_reason", "rejected_at"]


def pipe_payload(fields: list[str] | None = None, sep: str = "|") -> Column:
    """The raw fields joined by ``sep`` in export order, NULL fields skipped.

    Empty and space-only values stay as they are and nothing is escaped, so the
    text is for people to read, not to split back into columns.
    """
    return F.concat_ws(sep, *[F.col(c) for c in (fields or RECORD_FIELDS)])


def json_payload(fields: list[str] | None = None) -> Column:
    """A JSON object of the raw fields as strings, NULL fields left out.

    Unlike the pipe payload it round-trips: every non-NULL value parses back
    exactly, separators and quotes included.
    """
    return F.to_json(F.struct(*[F.col(c) for c in (fields or RECORD_FIELDS)]))


def quarantine(
    flagged: DataFrame,
    order: list[str],
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
    payload: Column | None = None,
    payload_name: str = "raw_data",
    first_id: int = 1,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Rejected rows of a verdict table as ``(reject_id, payload, reject_reason, rejected_at)``.

    ``flagged`` carries the raw fields, a ``reason`` column and the arrival
    columns in ``order``; ids run ``first_id``, ``first_id + 1``, ... in that
    order.  ``rejected_at`` is one value per run.  Rows matching ``exclude``
    on ``(payload, reject_reason)`` are dropped before numbering.
    """
    payload = pipe_payload() if payload is None else payload
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        *order, payload.alias(payload_name), F.col("reason").alias("reject_reason")
    )
    if exclude is not None:
        rejected = rejected.join(exclude, [payload_name, "reject_reason"], "left_anti")
    numbered = sequence_number(rejected, order, name="reject_id", start=first_id)
    return numbered.select(
        "reject_id",
        payload_name,
        "reject_reason",
        F.lit(loaded_at).cast("timestamp_ntz").alias("rejected_at"),
    )
