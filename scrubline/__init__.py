"""scrubline: Spark-native data-quality jobs for staff records.

The package turns dirty, text-only staff exports into trusted, typed tables:
it validates rows against declared rules, flags late duplicates by several keys,
quarantines failures with one reason, standardises names, emails, money and
dates, enforces a table contract before loading, and computes reports and
audits.  Everything is expressed with Spark column expressions and DataFrame
operators so that Catalyst plans the work and it scales with the cluster.

Layout:
  functions/  Column -> Column building blocks (parsing, rules, standardising)
  operators/  DataFrame -> DataFrame operators (verdicts, reports, graphs, ...)
  sources/    readers and writers (CSV text, export files, tables, layouts)
  plans/      whole jobs composed from operators (batch load, merges)
  streaming/  Structured Streaming versions of the jobs
"""

from scrubline.config import RUN_DATE, DEFAULT_LOAD_TIME

__all__ = ["RUN_DATE", "DEFAULT_LOAD_TIME"]
