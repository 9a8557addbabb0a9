"""Versioned Parquet tables.

Version ``n`` is an ordinary Spark write to the directory ``version=n``. It is committed once Spark has
written its ``_SUCCESS`` marker there. A failed write therefore leaves earlier versions readable, and
rewriting a version is idempotent. This module never deletes old versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from fairsketch.runtime import create_local_df
from fairsketch.sources.files import Folder
from fairsketch.sources.tables import write_table


class VersionedTable:
    """A table of numbered versions sharing one schema, read individually as snapshots or together as a log."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.folder = Folder(spark, path)

    def _path(self, version: int) -> str:
        return f"{self.folder.path}/version={version}"

    def _begun(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in self.folder.names("version=")
        )

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return self.folder.exists(f"version={version}/_SUCCESS")

    def versions(
        self, after: int | None = None, before: int | None = None
    ) -> list[int]:
        """Return committed versions in ascending order. The optional bounds are exclusive."""
        candidates = (
            v
            for v in self._begun()
            if (after is None or v > after) and (before is None or v < before)
        )
        return list(filter(self.has, candidates))

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest committed version, optionally among those below ``before``."""
        if before is not None and self.has(before - 1):
            return before - 1
        candidates = (
            v for v in reversed(self._begun()) if before is None or v < before
        )
        return next(filter(self.has, candidates), None)

    def write(self, df: DataFrame, version: int) -> None:
        """Write a new version or rewrite the latest one."""
        if self.has(version + 1):
            raise ValueError(
                f"version {version} of {self.folder.path} cannot change, as later ones build on it"
            )
        write_table(
            df.selectExpr(*self.columns), self.folder.path, f"version={version:d}"
        )

    def read(self, version: int | None) -> DataFrame:
        """Read one version, or return an empty DataFrame if ``version`` is ``None``."""
        if version is None:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def snapshot(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, optionally among those below ``before``."""
        return self.read(self.latest(before))

    def log(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (default: all committed) with their ``version`` partition column."""
        paths = [
            self._path(version)
            for version in (self.versions() if versions is None else versions)
        ]
        schema = f"{self.schema}, version bigint"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def lacks(self, version_col: Column) -> Column:
        """Return a predicate that is true where ``version_col`` is not a committed version.

        The predicate is expressed as ranges so that scans can use it for data skipping.
        """
        versions = self.versions()
        if not versions:
            return lit(True)
        gaps = [
            version_col.between(low + 1, high - 1)
            for low, high in pairwise(versions)
            if high - low > 1
        ]
        return reduce(
            or_, gaps, (version_col < versions[0]) | (version_col > versions[-1])
        )

    def is_next(self, version: int) -> bool:
        """Return whether the batch with this version still needs to be applied. Batches must arrive in order."""
        if self.has(version):
            return False
        latest = self.latest()
        if latest is not None and latest > version:
            raise ValueError(
                f"delivery {version} arrives after delivery {latest} in {self.folder.path}"
            )
        return True


def _latest_value(name: str) -> Column:
    return max_by(name, "version")


class UpsertTable:
    """A keyed, merge-on-read table in which each version stores only the changed rows.

    Reads return the latest row for each key by default; ``combine`` can supply a different aggregate over
    a column's changes. Every ``compact_every`` versions the changes are compacted into a full snapshot,
    which limits the number of directories a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
        combine: Callable[[str], Column] = _latest_value,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self.combine = combine
        self.changes = VersionedTable(spark, f"{path}/changes", schema)
        self.compacted = VersionedTable(spark, f"{path}/compacted", schema)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or update rows. ``changes_df`` must contain at most one row per key."""
        self.changes.write(changes_df, version)
        if (version + 1) % self.compact_every == 0:
            self.compacted.write(
                self._merged(self.compacted.latest(before=version), version + 1),
                version,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table with all versions applied, or only those below ``before``."""
        return self._merged(self.compacted.latest(before), before)

    def _merged(self, base_version: int | None, before: int | None) -> DataFrame:
        base_versions = [] if base_version is None else [base_version]
        change_versions = self.changes.versions(base_version, before)
        df = self.compacted.log(base_versions).unionByName(
            self.changes.log(change_versions)
        )
        if len(base_versions) + len(change_versions) > 1:
            value_columns = [
                name for name in self.changes.columns if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *(self.combine(name).alias(name) for name in value_columns)
            )
        return df.select(*self.changes.columns)
