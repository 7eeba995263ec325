"""Clusters of raw rows linked through shared employee ids or emails.

Rows are never paired with each other.  Each key value (a raw id or a
normalised email) is represented by the smallest ``rec_id`` holding it, found
with a partial aggregation; every row then contributes at most one edge, from
its id's representative to its email's representative.  Connected components
of that much smaller graph are found by turning it into stars, and each row
takes the label of its representatives.  The label is the smallest ``rec_id`` of
the component, because every representative is a row of it and no row is smaller
than its representatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.functions.text import normalize_email
from scrubline.operators.joins import join_many
from scrubline.sources.tables import staff_raw


def _hook(edges: DataFrame) -> DataFrame:
    """Link every vertex ``v`` and its smaller neighbours ``u`` to the smallest of them."""
    least = edges.groupBy("v").agg(F.min("u").alias("_m"))
    linked = join_many(edges, least, "v", "inner")
    moved = linked.select(F.col("u").alias("v"), F.col("_m").alias("u")).where("v != u")
    return moved.unionByName(least.select("v", F.col("_m").alias("u"))).distinct()


def _lift(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours ``v`` of every vertex ``u`` to the smallest neighbour of ``u``."""
    above = edges.groupBy(F.col("v").alias("u")).agg(F.min("u").alias("_m"))
    linked = join_many(edges, above, "u")
    return linked.select("v", F.coalesce("_m", "u").alias("u")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex has one smaller neighbour at most, which has none itself."""
    ends = edges.select("v", F.lit(1).alias("_up"), F.lit(0).alias("_down")).unionByName(
        edges.select(F.col("u").alias("v"), F.lit(0).alias("_up"), F.lit(1).alias("_down"))
    )
    ups = ends.groupBy("v").agg(F.sum("_up").alias("_up"), F.max("_down").alias("_down"))
    return ups.where("_up > 1 OR (_up = 1 AND _down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(v, label)`` for every vertex of ``edges``, with label the smallest vertex of its component.

    ``edges`` has ``src, dst`` in either direction, without NULLs.  Two steps
    alternate until nothing but stars is left: a vertex links its smaller neighbours
    to the smallest one, then its larger ones.  Chains shrink by a constant factor in
    each round, so the rounds grow with the logarithm of the longest chain.
    """
    pairs = edges.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u"))
    links = stored(pairs.where("v != u").distinct())
    while not _are_stars(links):
        links = stored(_lift(stored(_hook(links))))
    roots = links.select(F.col("u").alias("v"), F.col("u").alias("label")).distinct()
    return links.select("v", F.col("u").alias("label")).unionByName(roots)


def duplicate_clusters(raw: DataFrame) -> DataFrame:
    """``(rec_id, cluster_id)``: the smallest rec_id among all rows linked to each row."""
    id_key = F.when(F.trim("employee_id") != "", F.col("employee_id"))
    email = normalize_email("email")
    keyed = raw.select("rec_id", id_key.alias("_idk"), F.when(email != "", email).alias("_emk"))
    rep_id = keyed.where(F.col("_idk").isNotNull()).groupBy("_idk").agg(F.min("rec_id").alias("_a"))
    rep_em = keyed.where(F.col("_emk").isNotNull()).groupBy("_emk").agg(F.min("rec_id").alias("_b"))
    by_id = join_many(keyed, rep_id, "_idk")
    reps = stored(join_many(by_id, rep_em, "_emk").select("rec_id", "_a", "_b"))
    both = reps.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    labels = connected_components(both.select(F.col("_a").alias("src"), F.col("_b").alias("dst")))
    named = reps.withColumn("v", F.coalesce("_a", "_b"))
    return join_many(named, labels, "v").select(
        "rec_id", F.coalesce("label", "v", "rec_id").alias("cluster_id")
    )


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def duplicate_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate clusters over the staff_raw table in ``folder``."""
    return duplicate_clusters(staff_raw(spark, folder))


# --- the same result in DuckDB SQL over a view named ``staff_raw`` ---------------
# Every row is linked to the first row of each of its keys; the recursive walk
# collects everything reachable, whose least rec_id names the cluster.  It keeps
# one row per (row, reachable row), so it is for checking small tables only.

DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE k AS (
  SELECT rec_id,
         CASE WHEN trim(employee_id, ' ') <> '' THEN employee_id END AS idk,
         CASE WHEN lower(trim(email, ' ')) <> '' THEN lower(trim(email, ' ')) END AS emk
  FROM staff_raw),
edges AS (
  SELECT rec_id AS a, min(rec_id) OVER (PARTITION BY idk) AS b FROM k WHERE idk IS NOT NULL
  UNION
  SELECT rec_id, min(rec_id) OVER (PARTITION BY emk) FROM k WHERE emk IS NOT NULL),
und AS (SELECT a, b FROM edges WHERE a <> b UNION SELECT b, a FROM edges WHERE a <> b),
reach(r, l) AS (
  SELECT rec_id, rec_id FROM k
  UNION
  SELECT reach.r, und.b FROM reach JOIN und ON und.a = reach.l)
SELECT r AS rec_id, min(l) AS cluster_id FROM reach GROUP BY r
"""
