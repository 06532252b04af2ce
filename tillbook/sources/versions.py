"""Versioned Parquet tables with atomic multi-table commits.

A commit writes its rows to new directories, then publishes a small manifest listing every table's
directories. Readers use the latest manifest, so an interrupted job leaves the previous version
current. Nothing is ever overwritten or deleted.

Compaction is tiered: every fourth commit to a table merges the previous three directories, every
sixteenth also merges the three larger ones before those, and so on. Both the number of active
directories and write amplification therefore grow logarithmically with the number of commits.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.concurrency import run_concurrently
from tillbook.sources import files

_FAN_IN = 4


class Change(NamedTuple):
    """A change set that clears the tables in `clear`, then appends `add` by table name."""

    add: Mapping[str, DataFrame]
    clear: Collection[str] = ()


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables under `root` after `number` commits. Version 0 has no tables."""

    spark: SparkSession
    root: str
    number: int
    manifest: Mapping[str, Mapping[str, Any]]

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Version":
        """Load the latest committed version."""

        def is_missing(number: int) -> bool:
            return not files.exists(spark, _manifest_path(root, number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        manifest_json = (
            files.read_text(spark, _manifest_path(root, number)) if number else "{}"
        )
        return cls(spark, root, number, json.loads(manifest_json))

    def __contains__(self, name: str) -> bool:
        return name in self.manifest

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, relative to the root."""
        return self.manifest[name]["folders"] if name in self else []

    def n_commits(self, name: str) -> int:
        """Return the number of commits that appended to the table since it was last cleared."""
        return self.manifest.get(name, {}).get("n_commits", len(self.folders(name)))

    def read(self, name: str) -> DataFrame:
        """Read the table as of this version."""
        if name not in self:
            raise LookupError(f"No table {name} has been committed under {self.root}.")
        return self._read_folders(name, self.folders(name))

    def commit(self, *changes: Change) -> "Version":
        """Atomically commit `changes` as the next version. They must target distinct tables.

        Raises FileExistsError if a concurrent writer has already committed that version.
        """
        number = self.number + 1
        manifest = dict(self.manifest)
        writes = {}
        for change in changes:
            for name in change.clear:
                manifest.pop(name, None)
            for name, df in change.add.items():
                folder = f"{name}/{number}-{uuid4().hex}"
                schema = df.schema.jsonValue()
                active_folders = self.folders(name) if name in manifest else []
                n_commits = self.n_commits(name) + 1 if name in manifest else 1
                if n_to_merge := _folders_to_merge(n_commits):
                    df = df.unionByName(
                        self._read_folders(name, active_folders[-n_to_merge:])
                    )
                    active_folders = active_folders[:-n_to_merge]
                manifest[name] = dict(
                    schema=schema,
                    n_commits=n_commits,
                    folders=[*active_folders, folder],
                )
                writes[name] = partial(df.write.parquet, f"{self.root}/{folder}")
        run_concurrently(self.spark, writes)
        files.publish_text(
            self.spark, _manifest_path(self.root, number), json.dumps(manifest)
        )
        return Version(self.spark, self.root, number, manifest)

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.manifest[name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


def _folders_to_merge(n_commits: int) -> int:
    return (
        0
        if n_commits % _FAN_IN
        else _FAN_IN - 1 + _folders_to_merge(n_commits // _FAN_IN)
    )


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number}.json"
