"""Small document tables with odd rows, invented for these tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, label string, piece int"
SHARED = "This line is long enough to count and stands in many documents."


def documents(spark, n=60, seed=3):
    """Documents with NULLs in every column, blank and long texts, copies, repeated rows and extra columns."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "eps#lon", "Zürich", "l'été", "x", "42", "naïve", "ÉCOLE"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60)))
        if i % 4 == 0:
            text += f"\n  {SHARED.upper() if i % 8 else SHARED}\t\nend {i}"
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", None]), len(text)))
    long = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(9000))
    rows += [(100, None, None, None, None), (101, "", "en", "a", 0), (102, " \n\t ", "en", "b", 4), (103, long, "de", "a", 1),
             (104, long, "en", "c", 1), (105, rows[3][1], "en", "a", 5), (106, rows[3][1] + " more", "en", "a", 5),
             (107, "one", "en", "b", 3), (108, "one two", "en", "b", 7), (109, "\n\n", "en", "b", 2),
             (None, "no id", "en", "a", 5), (None, None, None, None, None)]
    rows += [rows[5], rows[5], (7, "another text under a used id", "en", "a", 1)]
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)


def texts(df):
    return [(r.doc_id, r.text, r.lang, r.source) for r in df.collect()]


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
