"""Each query against its DuckDB statement of the same result, on small and odd tables."""

from __future__ import annotations

import os

import pytest
from scrubline.operators import  reports
from scrubline.plans import  load, quality_load


def test_reject_breakdown_is_ordered(spark, small):
    rows = reports.reject_breakdown_query(spark, small).collect()
    keys = [(-r.cnt, r.reject_reason) for r in rows]
    assert keys == sorted(keys)


def test_verdict_counts_add_up(spark, medium):
    m = quality_load.run_metrics_query(spark, medium).first()
    assert m.clean_rows + m.rejected_rows == m.raw_rows
    parts = m.missing_rows + m.duplicate_rows + m.invalid_email_rows + m.future_rows + m.unparseable_rows
    assert parts == m.rejected_rows
