"""Finished writes of a folder, each of which readers see as a whole or not at all.

A writer puts its rows into a new folder and then adds one small file to the
ledger, which names that folder. The file appears in one step, so a write that
stopped midway is never in the ledger, and is simply done again. Nothing is
replaced in place: whoever reads an earlier folder can go on doing so. Storage
rules may remove folders that no entry names any more for longer than any reader
runs. One writer at a time may use a ledger.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.sources.written import read_written

ENTRY = "name string, folder string, finished_at timestamp"


class Ledger:
    """The ledger below a folder; `name` tells what an entry holds, such as a date or a version."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def new_folder(self) -> str:
        """Path for the rows of one write."""
        return os.path.join(self.base, f"rows-{uuid.uuid4().hex}")

    def finish(self, folder: str, names: DataFrame) -> None:
        """Make the rows of a folder count under the names in the only column of `names`."""
        name = F.col(names.columns[0]).cast("string").alias("name")
        entries = names.select(name, F.lit(os.path.basename(folder)).alias("folder"), F.current_timestamp().alias("finished_at"))
        entries.coalesce(1).write.mode("append").json(os.path.join(self.base, "ledger"))

    def entries(self) -> DataFrame:
        """The latest entry of each name."""
        rows = read_written(self.spark, os.path.join(self.base, "ledger"), ENTRY, "json")
        latest = rows.groupBy("name").agg(F.max_by(F.struct("folder", "finished_at"), F.struct("finished_at", "folder")).alias("e"))
        return latest.select("name", "e.*")

    def folders(self) -> dict[str, list[str]]:
        """Names by folder path, of the latest entries. There are as many as days or versions, not as rows."""
        found: dict[str, list[str]] = {}
        for entry in self.entries().orderBy("name").collect():
            found.setdefault(os.path.join(self.base, entry.folder), []).append(entry.name)
        return found
