"""Merge-on-read upserts on Parquet: one folder per commit; reads keep the latest row per key."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, substring_index

from zonecast.schemas import Fields, to_ddl
from zonecast.sources import storage

_created_in_this_run: set[str] = set()


class _Commit(NamedTuple):
    """A commit folder holding the net changes of commits ``since`` through ``number``."""

    number: int
    since: int
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> "_Commit":
        number, since, label = folder_name.removeprefix("commit=").split("-", 2)
        return cls(int(number), int(since), label)

    @property
    def folder_name(self) -> str:
        return f"commit={self.number}-{self.since}-{self.label}"


class KeyedTable:
    """A single-writer Parquet table with one row per key. Null is a valid key value.

    An upsert writes only the changed rows, so its cost scales with the change, not the table. It
    is committed once its folder is complete, so an interrupted write leaves the table unchanged.
    Its label is stored in the folder name as an idempotency key: reapplying a label is a no-op.

    With the default ``fold``, every 32nd upsert also compacts the previous 31 commits, every 1024th
    the previous 1023, and so on for ``levels`` levels, the last of which is a full compaction. This
    limits the number of folders a reader has to merge.

    With ``expire``, a run deletes its own superseded folders one compaction after they were
    superseded, which gives readers time to finish and bounds storage for long-running streams.
    Their labels are lost too, which is safe because a stream only replays its last batch. Folders
    from earlier runs are never deleted.

    With ``day_of``, a timestamp key column, commits are partitioned by day and can be read by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        keys: Sequence[str],
        fold: int = 32,
        levels: int = 3,
        expire: bool = False,
        day_of: str | None = None,
    ):
        if fold < 2:
            raise ValueError("fold must be at least 2")
        self.spark = spark
        self.path = path
        self.fields = fields
        self.keys = list(keys)
        self.fold = fold
        self.levels = levels
        self.expire = expire
        self.day_of = day_of

    def labels(self) -> list[str]:
        """Return the labels of the retained commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered to ``days``. Later upserts do not affect it."""
        active = _active_commits(self._commits())
        versions = self._versions(active, days)
        return (
            self._latest(versions) if len(active) > 1 else versions.select(*self.fields)
        )

    def keys_changed_after(self, commit_number: int) -> DataFrame:
        """Return all keys upserted after ``commit_number``, possibly along with older ones."""
        newer = [
            commit
            for commit in _active_commits(self._commits())
            if commit.number > commit_number
        ]
        return self._versions(newer).select(*self.keys).distinct()

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need. ``expire`` may delete them."""
        return self._superseded(self._commits())

    def upsert(self, rows: DataFrame, label: str) -> bool:
        """Upsert ``rows`` (at most one per key). Return False if the label was already applied."""
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return False
        number, span = _next_number(commits), 1
        while number % (span * self.fold) == 0:
            span *= self.fold
        span = number if span >= self.fold**self.levels else span
        to_compact = [
            commit
            for commit in _active_commits(commits)
            if commit.number > number - span
        ]
        if to_compact:
            updates = rows.select(*self.fields, lit(number).alias("commit"))
            rows = self._latest(updates.unionByName(self._versions(to_compact)))
        self._write(
            rows,
            _Commit(number, to_compact[-1].since if to_compact else number, label),
            commits,
        )
        return True

    def replace(self, rows: DataFrame, label: str) -> bool:
        """Overwrite the table with ``rows``. Return False if the label was already applied."""
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return False
        self._write(rows, _Commit(_next_number(commits), 1, label), commits)
        return True

    def _write(
        self, rows: DataFrame, commit: _Commit, prior_commits: list[_Commit]
    ) -> None:
        rows = rows.select(*self.fields)
        folder = self._folder(commit)
        if self.day_of:
            with_day = rows.withColumn("day", col(self.day_of).cast("date")).hint(
                "rebalance", "day"
            )
            storage.overwrite_writer(with_day).partitionBy("day").parquet(folder)
        else:
            storage.overwrite_writer(rows).parquet(folder)
        if self.expire:
            _created_in_this_run.add(folder)
        if self.expire and commit.since < commit.number:
            for stale_folder in _created_in_this_run.intersection(
                self._superseded(prior_commits)
            ):
                storage.remove(self.spark, stale_folder)
                _created_in_this_run.remove(stale_folder)

    def _commits(self) -> list[_Commit]:
        """List the completed commits, oldest first."""
        names = storage.list_complete_folders(
            self.spark, storage.join(self.path, "commit=*")
        )
        return sorted(map(_Commit.parse, names))

    def _superseded(self, commits: list[_Commit]) -> list[str]:
        return [
            self._folder(commit)
            for commit in sorted({*commits} - {*_active_commits(commits)})
        ]

    def _folder(self, commit: _Commit) -> str:
        return storage.join(self.path, commit.folder_name)

    def _versions(
        self, commits: list[_Commit], days: Collection[date] | None = None
    ) -> DataFrame:
        if not commits:
            columns = (
                lit(None).cast(sql_type).alias(name)
                for name, sql_type in self.fields.items()
            )
            return (
                self.spark.range(0).select(*columns, col("id").alias("commit")).limit(0)
            )
        reader = self.spark.read.schema(
            to_ddl({**self.fields, "commit": "string", "day": "date"})
        )
        rows = reader.option("basePath", self.path).parquet(*map(self._folder, commits))
        if days is not None:
            rows = rows.filter(
                col("day").isin([lit(str(day)).cast("date") for day in days])
            )
        commit_number = substring_index("commit", "-", 1).cast("bigint")
        return rows.select(*self.fields, commit_number.alias("commit"))

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.fields if name not in self.keys]
        latest_values = [max_by(name, "commit").alias(name) for name in value_cols]
        return versions.groupBy(*self.keys).agg(*latest_values).select(*self.fields)


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that no later commit has superseded, newest first."""
    active: list[_Commit] = []
    for commit in reversed(commits):
        if not active or commit.number < active[-1].since:
            active.append(commit)
    return active


def _next_number(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1
