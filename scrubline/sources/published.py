"""Tables that change together.

Each publication writes new folders for the rows that change, and then one small
commit file that names the current folders of every table.  Readers follow the newest commit, so
they see all tables as they were before a load or all as they are after it.  A load that
stops half-way leaves folders that no commit names.  Earlier commits stay readable.

One job at a time may publish under a root; a commit never replaces another.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PublishedTables:
    """Named tables under one folder, published by common commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- small text files --------------------------------------------------------

    def _write_text(self, name: str, text: str) -> None:
        """Create a file in one step; it is an error if it exists."""
        place, attempt = (self._path(os.path.join(self.root, n)) for n in (name, f"_attempts/{uuid.uuid4().hex}"))
        out = self._fs.create(attempt)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        self._fs.mkdirs(place.getParent())
        if self._fs.exists(place) or not self._fs.rename(attempt, place):
            raise FileExistsError(f"{place} was written by another job")

    def _read_text(self, name: str) -> str | None:
        place = self._path(os.path.join(self.root, name))
        if not self._fs.exists(place):
            return None
        lines = self.spark.read.text(place.toString(), wholetext=True).collect()  # one small file
        return lines[0][0]

    # --- definitions ---------------------------------------------------------------

    def declare(self, name: str, schema: StructType, defaults: dict[str, str] | None = None) -> None:
        """Create an empty table, unless it exists: then its definition stays as it is.

        ``defaults`` are the texts that fill columns which a load leaves out; all others are NULL then.
        """
        if self._read_text(f"{name}/definition.json") is None:
            self._write_text(f"{name}/definition.json", json.dumps({"schema": schema.jsonValue(), "defaults": defaults or {}}))

    def _as_declared(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with exactly the columns of the table's definition, if it has one."""
        found = self._read_text(f"{name}/definition.json")
        if found is None:
            return rows
        definition = json.loads(found)
        fields = StructType.fromJson(definition["schema"]).fields
        value = lambda f: F.col(f.name) if f.name in rows.columns else F.lit(definition["defaults"].get(f.name))
        return rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in fields))

    # --- publishing and reading ------------------------------------------------------

    def versions(self) -> list[int]:
        """Numbers of all commits, ascending."""
        place = self._path(os.path.join(self.root, "_commits"))
        if not self._fs.exists(place):
            return []
        return sorted(int(s.getPath().getName().removesuffix(".json")) for s in self._fs.listStatus(place))

    def commit(self, version: int | None = None) -> dict:
        """The commit ``version``, or the newest: ``version`` and, per table, its ``folders`` and ``rows``."""
        known = self.versions()
        version = version or (known[-1] if known else 0)
        text = self._read_text(f"_commits/{version}.json") if version else None
        return json.loads(text) if text else {"version": 0, "tables": {}}

    def publish(self, tables: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> dict:
        """Replace the rows of ``tables`` and add those of ``added`` at once; return the new commit.

        Other tables stay.  Rows are counted by the jobs that write them, and rows that
        a table already holds are not written again when others are added.
        """
        last = self.commit()
        version, written = last["version"] + 1, {n: t for n, t in last["tables"].items() if n not in tables}
        for name, rows in [*tables.items(), *(added or {}).items()]:
            folder, counted = f"{name}/{version}-{uuid.uuid4().hex[:8]}", Observation()
            declared = self._as_declared(name, rows).observe(counted, F.count(F.lit(1)).alias("rows"))
            declared.write.parquet(os.path.join(self.root, folder))
            before = written.get(name, {"folders": [], "rows": 0})
            written[name] = {"folders": [*before["folders"], folder], "rows": before["rows"] + counted.get["rows"]}
        commit = {"version": version, "tables": written}
        self._write_text(f"_commits/{version}.json", json.dumps(commit))
        return commit

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as of one commit or the newest; None if it was never published."""
        found = self.commit(version)["tables"].get(name)
        return found and self.spark.read.parquet(*(os.path.join(self.root, f) for f in found["folders"]))
