"""Reporting lines of the staff table as a graph: chains, subtrees and cycles.

Every id has at most one manager, so the graph is a forest plus a few small
cycles.  The walks use pointer doubling: each round replaces a node's pointer
by its pointer's pointer with one join, so a chain of length d resolves in
about log2(d) rounds instead of d.  The join key is a pointer, and pointers
pile up on top managers; the other side holds one row per node, so adaptive
execution can split a skewed key without duplicating work.  Each round's state
is checkpointed to the session's reliable checkpoint folder, which cuts the
lineage and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import checkpoint_root
from scrubline.operators.joins import look_up
from scrubline.sources.tables import staff_table


def manager_edges(table: DataFrame) -> DataFrame:
    """``(node, parent)`` per distinct non-NULL employee id.

    The parent is the smallest non-NULL manager id among the id's rows, and
    NULL when there is none or when it is no employee id of the table.
    """
    ids = (
        table.where(F.col("employee_id").isNotNull())
        .groupBy(F.col("employee_id").alias("node"))
        .agg(F.min("manager_id").alias("_m"))
    )
    known = ids.select(F.col("node").alias("_m"), F.lit(True).alias("_known"))
    return ids.join(known, "_m", "left").select(
        "node", F.when(F.col("_known"), F.col("_m")).alias("parent")
    )


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump(state: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One doubling round for rows not yet ``done``.

    ``state`` holds ``node, ptr, dist, done`` (plus ``lo`` when tracked).
    """
    extra = extra or []
    right = state.select(
        F.col("node").alias("_rn"),
        F.col("ptr").alias("_rptr"),
        F.col("dist").alias("_rdist"),
        F.col("done").alias("_rdone"),
        *[F.col(c).alias(f"_r{c}") for c in extra],
    )
    todo = state.where(~F.col("done"))
    moved = todo.join(right, todo["ptr"] == right["_rn"], "inner").select(
        "node",
        F.col("_rptr").alias("ptr"),
        (F.col("dist") + F.col("_rdist")).alias("dist"),
        F.col("_rdone").alias("done"),
        *[F.least(F.col(c), F.col(f"_r{c}")).alias(c) for c in extra],
    )
    return state.where(F.col("done")).unionByName(moved)


def walk_to_top(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve each node's chain of parents.

    Returns ``(resolved, endless)``: ``resolved`` has ``node, top, depth`` for
    chains that end at a node without parent; ``endless`` has ``node, ptr`` for
    the rest, whose chains run into a cycle.

    Stops after the first round in which no chain ends: then no chain longer
    than the steps covered so far can end at all, because such a chain would
    hold a node whose distance to the top falls in that round's range.
    """
    state = _cut(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("ptr"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
            F.col("parent").isNull().alias("done"),
        )
    )
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        state = _cut(_jump(state))
        now = state.where(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    resolved = state.where(F.col("done")).select("node", F.col("ptr").alias("top"), F.col("dist").alias("depth"))
    endless = state.where(~F.col("done")).select("node", "ptr")
    return resolved, endless


def cycle_members(edges: DataFrame, endless: DataFrame) -> DataFrame:
    """``(member_id, cycle_id, cycle_length)`` for nodes on a cycle of parents.

    Endless chains are doubled, tracking the least id passed, until each
    pointer has moved at least as many steps as there are endless nodes.  A
    pointer has then left its tail and sits on a cycle; doubling rotates each
    cycle onto itself, so the pointers cover every cycle node, and a cycle
    node's running minimum has seen its whole cycle.
    """
    n = endless.count()
    if n == 0:
        spark = edges.sparkSession
        return spark.createDataFrame([], "member_id int, cycle_id int, cycle_length int")
    e = endless.select("node").join(edges, "node")
    state = _cut(
        e.select(
            "node", F.col("parent").alias("ptr"), F.lit(1).alias("dist"), F.lit(False).alias("done"),
            F.least("node", "parent").alias("lo"),
        )
    )
    for _ in range(max(1, math.ceil(math.log2(n + 1)))):
        state = _cut(_jump(state, extra=["lo"]))
    on_cycle = state.select(F.col("ptr").alias("node")).distinct()
    members = state.join(on_cycle, "node", "left_semi").select(
        F.col("node").alias("member_id"), F.col("lo").alias("cycle_id")
    )
    lengths = members.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(lengths, "cycle_id").select(
        F.col("member_id").cast("int"), F.col("cycle_id").cast("int"), "cycle_length"
    )


def org_chain_depth(table: DataFrame) -> DataFrame:
    """``(employee_id, depth, top_id, endless)`` for every distinct employee id."""
    edges = _cut(manager_edges(table))
    resolved, endless = walk_to_top(edges)
    ended = resolved.select(
        F.col("node").cast("int").alias("employee_id"),
        F.col("depth").cast("int"),
        F.col("top").cast("int").alias("top_id"),
        F.lit(False).alias("endless"),
    )
    looping = endless.select(
        F.col("node").cast("int").alias("employee_id"),
        F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("int").alias("top_id"),
        F.lit(True).alias("endless"),
    )
    return ended.unionByName(looping)


def manager_cycles(table: DataFrame) -> DataFrame:
    """Ids whose chain of managers loops back to themselves, with their cycle."""
    edges = _cut(manager_edges(table))
    _, endless = walk_to_top(edges)
    return cycle_members(edges, endless)


def org_subtree_headcount(table: DataFrame) -> DataFrame:
    """``(employee_id, below)``: how many other ids reach each id by manager links.

    Cycle members are cut loose from their cycle to make a forest.  In round k every
    node knows how many nodes lie less than 2^k steps below it and passes that
    number on to its ancestor 2^k steps up, so the rounds grow with the logarithm
    of the depth.  A cycle member is reached by the other members and by
    everything below any member.
    """
    edges = _cut(manager_edges(table))
    _, endless = walk_to_top(edges)
    cycles = _cut(cycle_members(edges, endless)).withColumnRenamed("member_id", "node")
    loose = edges.join(cycles.select("node", F.lit(True).alias("_c")), "node", "left")
    state = _cut(loose.select("node", F.when(F.col("_c").isNull(), F.col("parent")).alias("ptr"), F.lit(0).cast("long").alias("below")))
    while not state.where("ptr IS NOT NULL").isEmpty():
        passed = state.where("ptr IS NOT NULL").groupBy(F.col("ptr").alias("node")).agg(F.sum(F.col("below") + 1).alias("_more"))
        above = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("_next"))
        moved = look_up(state, above, ["ptr"], F.col("node")).join(passed, "node", "left")
        state = _cut(moved.select("node", F.col("_next").alias("ptr"), (F.col("below") + F.coalesce("_more", F.lit(0))).alias("below")))
    members = state.join(cycles, "node")
    hanging = members.groupBy("cycle_id").agg(F.sum("below").alias("_hang"))
    on_cycle = members.join(hanging, "cycle_id").select("node", (F.col("cycle_length") - 1 + F.col("_hang")).alias("below"))
    plain = state.join(cycles, "node", "left_anti").select("node", "below")
    return plain.unionByName(on_cycle).select(F.col("node").cast("int").alias("employee_id"), "below")


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def org_chain_depth_query(spark: SparkSession, folder: str) -> DataFrame:
    """Org chain depth over the staff_table table in ``folder``."""
    return org_chain_depth(staff_table(spark, folder))

def manager_cycles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Manager cycles over the staff_table table in ``folder``."""
    return manager_cycles(staff_table(spark, folder))

def org_subtree_headcount_query(spark: SparkSession, folder: str) -> DataFrame:
    """Org subtree headcount over the staff_table table in ``folder``."""
    return org_subtree_headcount(staff_table(spark, folder))


# --- the same results in DuckDB SQL over a view named ``staff_table`` ------------
# A recursive walk from every id, capped at the number of ids: a chain without a
# cycle is shorter than that, so reaching the cap means the walk never ends.

_WALK_SQL = """
WITH RECURSIVE ids AS (
  SELECT employee_id AS node, min(manager_id) AS m FROM staff_table WHERE employee_id IS NOT NULL GROUP BY 1),
e AS (SELECT node, CASE WHEN m IN (SELECT node FROM ids) THEN m END AS parent FROM ids),
n AS (SELECT count(*) AS n FROM e),
walk(start, cur, steps) AS (
  SELECT node, node, 0 FROM e
  UNION ALL
  SELECT w.start, e.parent, w.steps + 1 FROM walk w JOIN e ON e.node = w.cur, n
  WHERE e.parent IS NOT NULL AND w.steps < n.n)
"""

ORG_CHAIN_DEPTH_SQL = _WALK_SQL + """,
last AS (SELECT start, max(steps) AS s FROM walk GROUP BY start)
SELECT l.start AS employee_id,
       CAST(CASE WHEN l.s < n.n THEN l.s END AS INTEGER) AS depth,
       CAST(CASE WHEN l.s < n.n THEN w.cur END AS INTEGER) AS top_id,
       l.s >= n.n AS endless
FROM last l JOIN walk w ON w.start = l.start AND w.steps = l.s, n
"""

MANAGER_CYCLES_SQL = _WALK_SQL + """,
back AS (SELECT start, min(steps) AS len FROM walk WHERE steps > 0 AND cur = start GROUP BY start)
SELECT b.start AS member_id, CAST(min(w.cur) AS INTEGER) AS cycle_id, CAST(b.len AS INTEGER) AS cycle_length
FROM back b JOIN walk w ON w.start = b.start AND w.steps BETWEEN 1 AND b.len
GROUP BY b.start, b.len
"""

ORG_SUBTREE_HEADCOUNT_SQL = _WALK_SQL + """,
reach AS (SELECT cur AS node, count(DISTINCT start) AS below FROM walk WHERE start <> cur GROUP BY cur)
SELECT e.node AS employee_id, CAST(coalesce(r.below, 0) AS BIGINT) AS below
FROM e LEFT JOIN reach r ON r.node = e.node
"""
