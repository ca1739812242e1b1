"""Commit log for snapshot folders.

Writers put each new version of a table in a folder of its own and then
append a commit record naming it. Readers take the newest commit. A write
that stops part way leaves a folder no commit names, which readers never
see; no folder is ever overwritten or removed, so a failed rebuild cannot
lose the previous version.

Records are small JSON documents written through Spark, so the log works on
any file system Spark can write to. One writer per log at a time.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fareflow.session import new_run_id

_RECORD_SCHEMA = "seq long, run string, doc string"


class CommitLog:
    """Sequence of JSON documents under ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def folder(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> tuple[int, dict[str, Any]] | None:
        """The newest committed document and its sequence number, or None."""
        try:
            rows = (
                self.spark.read.schema(_RECORD_SCHEMA)
                .json(f"{self.folder}/*")
                .orderBy(F.col("seq").desc(), F.col("run").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            return None
        if not rows:
            return None
        return rows[0]["seq"], json.loads(rows[0]["doc"])

    def commit(self, doc: dict[str, Any], after: int | None = None) -> int:
        """Append ``doc`` as the newest version; returns its sequence number.

        ``after`` is the sequence number the writer last read, which saves
        reading the log again.
        """
        if after is None:
            last = self.latest()
            after = -1 if last is None else last[0]
        seq = after + 1
        run = new_run_id()
        record = self.spark.createDataFrame([(seq, run, json.dumps(doc, sort_keys=True))], _RECORD_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.folder}/{seq:012d}-{run}")
        return seq
