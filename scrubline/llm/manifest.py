"""Merkle manifest of a dataset: one digest per document, per source and for everything.

The documents of a source, in order of doc_id, are the leaves of the source's tree.
Runs of FAN neighbours are hashed together, level by level, until one node is left.  The
tops of all sources are the leaves of one more tree, whose top stands for the dataset.

Only every few levels are stored.  A proof needs the neighbours of a leaf and of all
nodes above it.  The stored nodes below one node a few levels up form a block of bounded
size; the levels between are computed again from the block, give their neighbours
to the proofs, and are forgotten.  So a manifest takes little more room than its leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import scratch_path
from scrubline.llm.common import read_table
from scrubline.operators.joins import look_up
from scrubline.operators.ordinals import sequence_number

# Nodes that are hashed together, and levels from one stored level to the next.
FAN, EVERY = 3, 4
BLOCK = FAN**EVERY
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = ["tree", "size", "at", "digest"]


def record_digest(values: list[Column]) -> Column:
    """The digest of a row's values, each written with its length, so that no two rows look alike."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The top that ``leaf`` leads to, with the neighbours in ``path`` hashed in on the way up."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _stored_levels(largest: int) -> list[int]:
    """The stored levels that have nodes above them, for trees of up to ``largest`` leaves."""
    return [k for k in range(0, 64, EVERY) if k == 0 or FAN**k < largest]


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """The ``nodes`` of a stored level below each ``parent`` EVERY levels up, and the levels between.

    Column ``level_k`` holds the block's digests k levels up.  A tree that has a single
    node left keeps it as it is.
    """
    kept = F.struct("at", "digest", *(c for c in nodes.columns if c not in NODE))
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("parent")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(kept)).alias("nodes"))
    blocks = blocks.withColumn("level_0", F.col("nodes.digest"))
    for k in range(EVERY):
        below = F.col(f"level_{k}")
        runs = F.sequence(F.lit(0), F.expr(f"(size(level_{k}) - 1) div {FAN}"))
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FAN + 1, FAN), ""), 256))
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("size") > FAN ** (level + k), above).otherwise(below))
    return blocks


def _write_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Store every few levels of the trees above ``nodes``, and return the top of each."""
    spark = nodes.sparkSession
    nodes.write.parquet(f"{folder}/level-0")
    level, largest = 0, spark.read.parquet(f"{folder}/level-0").agg(F.max("size")).first()[0] or 0
    for level in _stored_levels(largest):
        blocks = _blocks(spark.read.parquet(f"{folder}/level-{level}").select(NODE), level)
        tops = blocks.select("tree", "size", F.col("parent").alias("at"), F.col(f"level_{EVERY}")[0].alias("digest"))
        tops.write.parquet(f"{folder}/level-{level + EVERY}")
    return spark.read.parquet(f"{folder}/level-{level + EVERY}")


def _read_paths(spark: SparkSession, folder: str, tops: DataFrame) -> DataFrame:
    """The leaves stored in ``folder`` with their ``path``; ``tops`` has that above each tree's top.

    Other columns of the leaves and of ``tops`` pass through.
    """
    largest = spark.read.parquet(f"{folder}/level-0").agg(F.max("size")).first()[0] or 0
    paths = tops.withColumn("parent", F.lit(0).cast("long"))
    for level in reversed(_stored_levels(largest)):
        blocks = _blocks(spark.read.parquet(f"{folder}/level-{level}"), level)
        down = blocks.join(paths, ["tree", "parent"]).withColumn("node", F.explode("nodes"))
        steps = []
        for k in range(EVERY):
            place = F.expr(f"int(node.at % {BLOCK}) div {FAN**k}").cast("int")
            run = F.slice(f"level_{k}", F.floor(place / FAN).cast("int") * FAN + 1, F.lit(FAN))
            before = (place % FAN).cast("int")
            step = F.struct(F.array_join(F.slice(run, F.lit(1), before), "").alias("left"),
                            F.array_join(F.slice(run, before + 2, F.lit(FAN)), "").alias("right"))
            steps.append(F.when(F.col("size") > FAN ** (level + k), step))
        path = F.concat(F.array_compact(F.array(*steps)), "path").alias("path")
        above = [c for c in paths.columns if c not in ("tree", "parent", "path")]
        paths = down.select("tree", F.col("node.at").alias("parent"), path, *above, "node.*").drop("at")
        if level:
            paths = paths.drop("digest")
    return paths.drop("parent")


def write_manifest(leaves: DataFrame, folder: str) -> str | None:
    """Store the manifest of ``leaves`` (source, doc_id, leaf) in a new ``folder`` and return its top.

    Other columns, of types that can be ordered, are stored with the leaves.  A NULL source
    comes first, as does a NULL doc_id.  Rows that share a doc_id are ordered by their digests, and
    repeated rows are leaves of their own.  Without any leaf there is no top.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    ordered = sequence_number(leaves, ["source", "doc_id", "leaf"], "at", 0).withColumn("key", key)
    sources = ordered.groupBy("key", "source").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    sources = sequence_number(sources, ["source"], "tree", 0)
    # one source may hold a large share of all rows
    placed = look_up(ordered.drop("source"), sources.drop("source"), ["key"], F.col("at"))
    nodes = placed.withColumn("at", F.col("at") - F.col("first")).withColumnRenamed("leaf", "digest").drop("key", "first")
    tops = _write_trees(nodes, f"{folder}/documents").select("tree", "digest")
    forest = tops.join(sources.select("tree", "source"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.lit(sources.count()).cast("long").alias("size"),
        F.col("tree").alias("at"), "digest", "source")
    top = _write_trees(forest, f"{folder}/sources").first()
    return top and top["digest"]


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of a stored manifest with its source, the source's ``subroot`` and its ``path`` to the top.

    ``path`` holds, from the leaf up, the digests to the ``left`` and ``right`` of each node in its run.
    """
    start = spark.range(1).select(F.col("id").alias("tree"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    sources = _read_paths(spark, f"{folder}/sources", start).drop("tree").withColumnRenamed("digest", "subroot")
    # the place of a source among all is the number of its tree
    numbered = spark.read.parquet(f"{folder}/sources/level-0").select(F.col("at").alias("tree"), F.col("source").alias("name"))
    tops = sources.join(numbered, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return _read_paths(spark, f"{folder}/documents", tops).drop("tree").withColumnRenamed("digest", "leaf")


def document_leaves(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, leaf, claimed)``: each document's digest, and that of a copy to be checked.

    The copies of about half of the documents have lost their line breaks.  A NULL text has none to lose.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in FIELDS]
    hashed = docs.select(*FIELDS, record_digest([F.col(c) for c in FIELDS]).alias("leaf"))
    claimed = F.when(changed & F.contains("text", F.lit("\n")), record_digest(copy)).otherwise(F.col("leaf"))
    return hashed.select("doc_id", "source", "leaf", claimed.alias("claimed"))


def verified_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' manifest and proofs, and whether copies of the documents, some of them changed, pass."""
    place = scratch_path(spark, "manifest")
    root = write_manifest(document_leaves(read_table(spark, folder)), place)
    proofs = read_proofs(spark, place).withColumns({"root": F.lit(root), "folded_root": folded(F.col("claimed"), F.col("path"))})
    beside = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
