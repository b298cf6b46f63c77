"""A stream's output table that merges its many small parts into few files for each hour.

A stream lands each micro-batch as a part of its own. A merge writes the rows of all
parts into folders by hour and then commits: one small file, renamed into place, says
which folders hold the merged rows and up to which micro-batch. Readers take
the newest commit and the parts behind it, so they see every row exactly once, before,
during and after a merge. A merge that stopped before its commit has changed nothing and is
repeated; one that stopped after it is complete. Late rows get a further folder in their
hour, until it has several and is written anew as a whole.

    <table>/landed/batch_id=N    parts, in order of their micro-batches
    <table>/merged/<run>/_hour=H    merged rows of one hour
    <table>/commits/<number>    what holds the table since then
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.streaming.batches import BATCH, batch_path

# Folders that an hour may have before a merge writes all its rows anew.
HOUR_FOLDERS = 8

_HOUR = "_hour"
_PART = "_part"


class Commit(NamedTuple):
    """What holds the table: all micro-batches up to one, merged into folders by hour."""
    number: int = 0
    merged_to: int = -1
    hours: dict[str, list[str]] = {}


class StreamTable:
    """The output table of one stream, under ``path`` on any file system that Spark writes to.

    ``time`` names the timestamp column whose hour divides the merged table. One
    process lands and merges; any number of others may read.
    """

    def __init__(self, spark: SparkSession, path: str, time: str):
        self.spark, self.path, self.time = spark, path.rstrip("/"), time
        self._own: list[str] = []  # folders written by this object, the only ones it may remove
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))

    def _names(self, folder: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._at(folder))) if self._fs.exists(self._at(folder)) else []

    def land(self, rows: DataFrame, batch_id: int, parts: Column | None = None) -> None:
        """Store a micro-batch; a replayed one replaces itself, and one that is merged already stays as it is.

        With ``parts`` it is stored in one file or more for each value of this column.
        """
        if batch_id <= self.newest().merged_to:
            return
        self._own.append(f"landed/{BATCH}={batch_id}")
        path = batch_path(f"{self.path}/landed", batch_id)
        if parts is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows.withColumn(_PART, parts).repartition(_PART).write.mode("overwrite").partitionBy(_PART).parquet(path)

    def newest(self) -> Commit:
        """The newest commit, or an empty one before the first merge."""
        names = [n for n in self._names("commits") if n.isdigit()]
        if not names:
            return Commit()
        text = self.spark.read.text(f"{self.path}/commits/{names[-1]}", wholetext=True).first()[0]
        return Commit(**json.loads(text))

    def _landed(self, after: int) -> dict[int, str]:
        """Complete parts of later micro-batches."""
        found = {int(n.partition("=")[2]): f"landed/{n}" for n in self._names("landed") if n.startswith(f"{BATCH}=")}
        return {i: name for i, name in sorted(found.items()) if i > after and self._fs.exists(self._at(f"{name}/_SUCCESS"))}

    def _rows(self, folders: list[str]) -> DataFrame:
        # Looked up recursively, names of folders give no columns.
        return self.spark.read.option("recursiveFileLookup", "true").parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self, commit: Commit | None = None) -> DataFrame:
        """All rows landed so far, each once, with ``hour``; as of an earlier ``commit`` if given."""
        commit = commit or self.newest()
        merged = [folder for folders in commit.hours.values() for folder in folders]
        small = list(self._landed(commit.merged_to).values())
        if not merged and not small:
            raise FileNotFoundError(f"nothing has landed in {self.path}")
        return self._rows(merged + small).withColumn("hour", F.date_trunc("hour", self.time))

    def merge(self) -> Commit:
        """Merge all complete parts that no commit covers yet; without any, nothing changes."""
        last = self.newest()
        parts = self._landed(last.merged_to)
        if not parts:
            return last
        hour = F.coalesce(F.date_format(F.date_trunc("hour", self.time), "yyyyMMddHH"), F.lit("none"))
        new = self._rows(list(parts.values()))
        crowded = {h: f for h, f in last.hours.items() if len(f) >= HOUR_FOLDERS}
        if crowded:
            touched = {r[0] for r in new.select(hour.alias(_HOUR)).distinct().collect()}
            crowded = {h: f for h, f in crowded.items() if h in touched}
        if crowded:
            new = new.unionByName(self._rows([f for folders in crowded.values() for f in folders]))
        run = f"merged/{uuid.uuid4().hex}"
        self._own.append(run)
        # Large hours are cut into files of a good size, and small ones get a single file.
        (new.withColumn(_HOUR, hour).hint("rebalance", _HOUR).write.partitionBy(_HOUR).parquet(f"{self.path}/{run}"))
        hours = {h: list(f) for h, f in last.hours.items() if h not in crowded}
        for name in self._names(run):
            if name.startswith(f"{_HOUR}="):
                hours.setdefault(name.partition("=")[2], []).append(f"{run}/{name}")
        commit = Commit(last.number + 1, max(parts), hours)
        self._commit(commit)
        return commit

    def _commit(self, commit: Commit) -> None:
        # A rename shows the whole file or none of it, and fails if another merge took the number.
        draft, place = self._at(f"commits/draft-{uuid.uuid4().hex}"), self._at(f"commits/{commit.number:012d}")
        out = self._fs.create(draft, False)
        out.write(json.dumps(commit._asdict()).encode())
        out.close()
        if self._fs.exists(place) or not self._fs.rename(draft, place):
            raise RuntimeError(f"another merge of {self.path} has committed number {commit.number}")

    def clean(self) -> list[str]:
        """Remove the parts and folders that the newest commit replaced, and return those left for others to remove.

        Only what this object wrote is removed. Call it when no reader that started
        before the last merge is still at work.
        """
        commit = self.newest()
        used = {folder.rpartition("/")[0] for folders in commit.hours.values() for folder in folders}
        old = [f"landed/{n}" for n in self._names("landed") if n.startswith(f"{BATCH}=") and int(n.partition("=")[2]) <= commit.merged_to]
        old += [f"merged/{n}" for n in self._names("merged") if f"merged/{n}" not in used]
        for folder in [f for f in old if f in self._own]:
            self._fs.delete(self._at(folder), True)
        return [f for f in old if f not in self._own]
