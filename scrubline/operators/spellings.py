"""Finding rare misspellings of categories and the frequent spellings that they stand for.

Two spellings that differ by one edit become equal when the right letter is deleted from one
or both.  So each spelling is indexed under itself and under all texts with one letter less, and only
spellings that share an entry are compared.  The work is done on distinct spellings, which are few,
never on pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import stored
from scrubline.sources.tables import staff_raw

CATEGORY_COLUMNS = ["department", "job_title", "state", "status"]
# How many times as frequent the right spelling must be.
TIMES = 20


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one character is inserted, deleted or replaced, or two neighbours are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (a != b) & ((F.levenshtein(a, b) == 1) | ((F.char_length(a) == F.char_length(b)) & swapped))


def _entries(text: Column) -> Column:
    """Hashes of ``text`` and of it with each single character deleted."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def misspelt_categories(raw: DataFrame, columns: list[str] = CATEGORY_COLUMNS, times: int = TIMES) -> DataFrame:
    """``(column_name, spelling, correct, rows)`` for each spelling with a far more frequent one beside it.

    Spaces at the ends and upper case do not matter; NULL and empty texts are left out.  The
    right spelling starts with the same character.  Of several, the most frequent counts, then the first.
    """
    pairs = ", ".join(f"'{c}', lower(trim(`{c}`))" for c in columns)
    values = raw.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, spelling)")).where("spelling != ''")
    counts = stored(values.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows")))
    indexed = counts.withColumn("entry", F.explode(_entries(F.col("spelling"))))
    likely = indexed.select("column_name", "entry", F.col("spelling").alias("correct"), F.col("rows").alias("often")).where(
        F.col("often") >= times)
    near = indexed.join(likely, ["column_name", "entry"]).where(
        (F.col("often") >= times * F.col("rows"))
        & (F.left("spelling", F.lit(1)) == F.left("correct", F.lit(1))) & one_edit_apart(F.col("spelling"), F.col("correct")))
    return near.groupBy("column_name", "spelling", "rows").agg(
        F.min_by("correct", F.struct(-F.col("often"), F.col("correct"))).alias("correct")).select("column_name", "spelling", "correct", "rows")


def fold_categories(raw: DataFrame, columns: list[str] = CATEGORY_COLUMNS, times: int = TIMES) -> DataFrame:
    """``raw`` with each misspelt category replaced by the frequent spelling in lower case; all else stays as it is."""
    found = misspelt_categories(raw, columns, times)
    for column in columns:
        # few spellings are misspelt; were they many, Spark would shuffle instead of broadcasting them
        right = found.where(F.col("column_name") == column).select(F.col("spelling").alias("_spelling"), F.col("correct").alias("_correct"))
        raw = raw.join(right, F.lower(F.trim(column)) == F.col("_spelling"), "left").withColumn(
            column, F.coalesce("_correct", column)).drop("_spelling", "_correct")
    return raw


def fold_misspelt_categories_query(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt departments, job titles, states and statuses of staff_raw."""
    return misspelt_categories(staff_raw(spark, folder))


_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, lower(trim({c}, ' ')) AS spelling FROM staff_raw" for c in CATEGORY_COLUMNS)

FOLD_MISSPELT_CATEGORIES_SQL = f"""
WITH c AS (SELECT column_name, spelling, count(*) AS rows FROM ({_VALUES}) WHERE spelling <> '' GROUP BY ALL),
p AS (SELECT a.column_name, a.spelling, b.spelling AS correct, a.rows,
             row_number() OVER (PARTITION BY a.column_name, a.spelling ORDER BY b.rows DESC, b.spelling) AS n
      FROM c AS a JOIN c AS b ON a.column_name = b.column_name AND b.rows >= {TIMES} * a.rows AND a.spelling[1] = b.spelling[1]
      AND damerau_levenshtein(a.spelling, b.spelling) = 1)
SELECT column_name, spelling, correct, rows FROM p WHERE n = 1
"""
