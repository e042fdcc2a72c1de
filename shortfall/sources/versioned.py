"""A versioned Parquet table with upserts by key and atomic commits."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shortfall.operators.grouping import last_per_key
from shortfall.operators.joins import lookup
from shortfall.runtime import create_small_df
from shortfall.sources import folders
from shortfall.sources.schemas import PUBLISHED_SCORES, to_schema_ddl

DELETED_COLUMN = "deleted"
COMPACTION_THRESHOLD = 0.1
NUM_BUCKETS = 4096

_FULL = "full"
_CHANGES = "changes"
_ALL_CHANGES = "merged"


class _Commit(NamedTuple):
    """A committed directory, named ``<number>-v<version>-<kind>-<uuid>``."""

    number: int
    version: int
    kind: str
    path: str


class VersionedTable:
    """A merge-on-read table stored as numbered Parquet directories, each a full snapshot or a delta.

    Every write goes to a new directory, which becomes visible once Spark writes its ``_SUCCESS`` marker.
    An interrupted write therefore leaves the previous version readable, and a merge writes only changed
    rows. Rewriting a version, as a replayed micro-batch does, supersedes that version and all later
    ones. Concurrent writers are not supported.

    Once ``compact_every`` deltas accumulate they are compacted into one, which limits how many a read
    opens. If they total at least 10% of the snapshot's size, a new snapshot is written instead.
    With ``cluster_by``, snapshot files are clustered by the hash bucket of that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        compact_every: int = 16,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.cluster_by = cluster_by

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None before the first write."""
        commits = self._writes()
        return commits[-1].version if commits else None

    def read(
        self, version: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). The result is empty before the first write.

        With ``around``, only rows whose ``cluster_by`` value appears in that DataFrame are guaranteed to
        be returned. Predicate pushdown then skips Parquet row groups with no matching buckets.
        """
        return self._read(_parts(self._writes(), version), around)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        commits = self._writes()
        self._write_full(commits, df, self._version_to_write(commits, version))

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must be unique by key. A row with ``deleted`` set to true deletes its key."""
        commits = self._writes()
        version = self._version_to_write(commits, version)
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        if not _parts(commits, version - 1):
            self._write_full(
                commits, changes.where(f"{DELETED_COLUMN} IS NOT TRUE"), version
            )
            return
        self._write(
            commits,
            changes.selectExpr(*self.columns, DELETED_COLUMN, f"{version}L AS version"),
            version,
            _CHANGES,
        )
        active_commits = _parts(commits, version)
        if len(active_commits) > self.compact_every:
            snapshot_size, *delta_sizes = (
                folders.size_in_bytes(self.spark, commit.path)
                for commit in active_commits
            )
            if sum(delta_sizes) >= COMPACTION_THRESHOLD * snapshot_size:
                self._write_full(commits, self._read(active_commits), version)
            else:
                self._write(
                    commits, self._changes(active_commits[1:]), version, _ALL_CHANGES
                )

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List committed directories not needed by the last ``keep_versions`` versions, without deleting them."""
        commits = self._writes()
        retained_versions = (
            [commits[-1].version - offset for offset in range(keep_versions)]
            if commits
            else []
        )
        retained_commits = {
            commit
            for version in retained_versions
            for commit in _parts(commits, version)
        }
        return [commit.path for commit in commits if commit not in retained_commits]

    def _read(
        self, commits: list[_Commit], around: DataFrame | None = None
    ) -> DataFrame:
        if not commits:
            return create_small_df(self.spark, [], to_schema_ddl(self.columns))
        snapshot = self._scan(commits[:1], {"_bucket": "int"})
        if around is not None:
            buckets = [
                str(bucket)
                for (bucket,) in around.select(self._bucket()).distinct().collect()
            ]
            snapshot = snapshot.where(f"_bucket IN ({', '.join(buckets) or 'NULL'})")
        snapshot = snapshot.drop("_bucket")
        if len(commits) == 1:
            return snapshot
        changes = self._changes(commits[1:])
        unchanged = lookup(
            snapshot,
            changes.select(*self.keys),
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return unchanged.unionByName(
            changes.where(f"{DELETED_COLUMN} IS NOT TRUE").select(*self.columns)
        )

    def _changes(self, commits: list[_Commit]) -> DataFrame:
        changes = self._scan(commits, {DELETED_COLUMN: "boolean", "version": "bigint"})
        return (
            last_per_key(changes, self.keys, ["version"])
            if len(commits) > 1
            else changes
        )

    def _scan(
        self, commits: list[_Commit], extra_columns: Mapping[str, str]
    ) -> DataFrame:
        reader = self.spark.read.schema(to_schema_ddl(self.columns | extra_columns))
        return reader.parquet(*(folders.escape_glob(commit.path) for commit in commits))

    def _bucket(self) -> Column:
        return pmod(F.hash(self.cluster_by), NUM_BUCKETS)

    def _version_to_write(self, commits: list[_Commit], version: int | None) -> int:
        if version is None:
            return commits[-1].version + 1 if commits else 0
        if version > (commits[-1].version if commits else 0) + 1:
            raise ValueError(
                f"Version {version} of {self.path} cannot be written, since the one before it is missing"
            )
        return version

    def _write_full(self, commits: list[_Commit], df: DataFrame, version: int) -> None:
        df = df.select(*self.columns)
        if self.cluster_by:
            bucketed = df.withColumn("_bucket", self._bucket())
            df = bucketed.hint("rebalance", "_bucket").sortWithinPartitions("_bucket")
        self._write(commits, df, version, _FULL)

    def _write(
        self, commits: list[_Commit], df: DataFrame, version: int, kind: str
    ) -> None:
        """Write ``df`` as the next commit and append that commit to ``commits``."""
        commit_number = commits[-1].number + 1 if commits else 1
        path = f"{self.path}/{commit_number:010d}-v{version}-{kind}-{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        commits.append(_Commit(commit_number, version, kind, path))

    def _writes(self) -> list[_Commit]:
        commits = []
        for marker in folders.glob(self.spark, self.path, "[0-9]*-v*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            commit_number, version, kind, _ = path.rpartition("/")[2].split("-")
            commits.append(
                _Commit(int(commit_number), int(version.removeprefix("v")), kind, path)
            )
        return sorted(commits)


def _parts(commits: list[_Commit], version: int | None) -> list[_Commit]:
    """Return the commits needed to read a version: a full snapshot followed by its deltas."""
    deltas = []
    for commit in reversed(commits):
        if version is None or commit.version <= version:
            if commit.kind == _FULL:
                return [commit, *deltas]
            if not deltas or deltas[0].kind != _ALL_CHANGES:
                deltas.insert(0, commit)
            version = commit.version - 1
    return deltas


def open_score_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Open the published scores table in ``base_dir``. Dashboard jobs can safely read it during an overwrite."""
    return VersionedTable(
        spark, f"{base_dir}/{PUBLISHED_SCORES.name}", PUBLISHED_SCORES.columns, ["din"]
    )
