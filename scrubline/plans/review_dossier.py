"""For pairs of raw rows still to be decided: what the staff table holds under their ids and emails.

The staff table is kept in two copies for look-ups, one divided by employee id and one by email.
A search opens only the parts that can hold the ids or emails it is after.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from scrubline.config import scratch_path, stored
from scrubline.functions.parse import parse_id
from scrubline.functions.text import normalize_email
from scrubline.plans.quality_load import _sql_id
from scrubline.sources.tables import read_table, staff_raw, staff_table

FOUND_COLUMNS = ["employee_id", "full_name", "email", "department", "status"]


@dataclass(frozen=True)
class StaffLookup:
    """Copies of a staff table under ``path``, each divided into ``parts`` folders by one column.

    Give large tables more parts: a part is the least that a search reads.
    """

    path: str
    parts: int = 32

    def part(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def write(self, table: DataFrame) -> None:
        """Store ``table``; rows without an id (or email) are left out of the copy by id (or email)."""
        for key, other in (("employee_id", "email"), ("email", "employee_id")):
            # Ranges may end within a key, so an address that many rows share is written by many tasks.
            laid = table.where(F.col(key).isNotNull()).withColumn("part", self.part(F.col(key))).repartitionByRange("part", key, other)
            laid.sortWithinPartitions("part", key).write.partitionBy("part").parquet(os.path.join(self.path, key))

    def find(self, wanted: DataFrame, value: str, key: str, schema: StructType) -> DataFrame:
        """``wanted`` joined to the stored rows, of columns ``schema``, whose ``key`` equals its ``value``.

        The numbers of the parts to open, at most ``parts`` of them, are looked up first.
        """
        wanted = wanted.where(F.col(value).isNotNull()).withColumn("_part", self.part(F.col(value)))
        needed = [r[0] for r in wanted.select("_part").distinct().collect()]
        rows = wanted.sparkSession.read.schema(StructType([*schema, StructField("part", IntegerType())])).parquet(
            os.path.join(self.path, key)).where(F.col("part").isin(needed))
        return wanted.join(rows, F.col(value) == F.col(key)).drop("_part", "part")


def review_sides(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """``(review_id, side, rec_id, _id, _email)``: both rows of each open review, with their standardised id and email."""
    sides = reviews.where("same_person IS NULL").select("review_id", F.inline(F.array(
        *[F.struct(F.lit(s).alias("side"), F.col(f"rec_id_{s}").alias("rec_id")) for s in "ab"])))
    email = normalize_email("email")
    keys = raw.select("rec_id", parse_id("employee_id").alias("_id"), F.when(email != "", email).alias("_email"))
    return sides.join(keys, "rec_id", "left").select("review_id", "side", "rec_id", "_id", "_email")


def open_review_dossier(reviews: DataFrame, raw: DataFrame, lookup: StaffLookup, schema: StructType) -> DataFrame:
    """One row per open review, side and staff row found; a side that finds nothing has one row with NULLs.

    ``found_by`` tells whether the employee id, the email or both led to the staff row.  ``schema`` holds
    the columns of the stored staff table; a review id must not repeat.
    """
    sides = stored(review_sides(reviews, raw))
    same_id, same_email = (F.coalesce(F.col(c) == F.col(f), F.lit(False)) for c, f in (("employee_id", "_id"), ("email", "_email")))
    needed = StructType([schema[c] for c in FOUND_COLUMNS])
    by_id = lookup.find(sides, "_id", "employee_id", needed).withColumn("found_by", F.when(same_email, "both").otherwise("employee_id"))
    by_email = lookup.find(sides, "_email", "email", needed).where(~same_id).withColumn("found_by", F.lit("email"))
    found = by_id.unionByName(by_email).select("review_id", "side", "found_by", *FOUND_COLUMNS)
    return sides.drop("_id", "_email").join(found, ["review_id", "side"], "left")


def open_review_dossier_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the staff table of ``folder`` for look-ups and find what it holds on all open reviews."""
    table = staff_table(spark, folder)
    lookup = StaffLookup(scratch_path(spark, "staff-lookup"))
    lookup.write(table)
    return open_review_dossier(read_table(spark, folder, "pair_reviews"), staff_raw(spark, folder), lookup, table.schema)


OPEN_REVIEW_DOSSIER_SQL = f"""
WITH sides AS (SELECT review_id, unnest(['a', 'b']) AS side, unnest([rec_id_a, rec_id_b]) AS rec_id FROM pair_reviews WHERE same_person IS NULL),
keyed AS (SELECT sides.*, {_sql_id("r.employee_id")} AS id, nullif(lower(trim(r.email, ' ')), '') AS mail
          FROM sides LEFT JOIN staff_raw r ON sides.rec_id = r.rec_id)
SELECT review_id, side, rec_id,
       CASE WHEN t.employee_id = id AND t.email = mail THEN 'both' WHEN t.employee_id = id THEN 'employee_id'
            WHEN t.email = mail THEN 'email' END AS found_by, t.employee_id, full_name, t.email, department, status
FROM keyed LEFT JOIN staff_table t ON t.employee_id = id OR t.email = mail
"""
