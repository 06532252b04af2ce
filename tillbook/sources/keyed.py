"""A persistent table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import upsert
from tillbook.operators.ordering import first_per_key
from tillbook.sources.versions import Change, Version

_COMMIT = "_commit"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a base plus pending upserts, so only changed rows are written.

    After `max_pending` upserts accumulate, the next one compacts them into a new base. Each
    operation is one atomic commit, so an interruption leaves either the old or the new table.
    """

    spark: SparkSession
    root: str
    name: str
    key: Sequence[str]
    max_pending: int = 16

    def exists(self) -> bool:
        """Return whether the table has been committed."""
        return self.name in self._latest()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot at `version` (default: latest), unaffected by later upserts."""
        version = version or self._latest()
        if self._pending not in version:
            return version.read(self.name)
        pending_df = version.read(self._pending)
        if version.n_commits(self._pending) > 1:
            pending_df = first_per_key(pending_df, self.key, [F.desc(_COMMIT)])
        return upsert(version.read(self.name), pending_df.drop(_COMMIT), self.key)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        version = self._latest()
        if self.name not in version:
            version.commit(Change({self.name: df}))

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. `updates_df` must have one row per key.

        This operation is idempotent with respect to the table's rows.
        """
        version = self._latest()
        version.commit(self.plan_upsert(version, updates_df))

    def plan_upsert(self, version: Version, updates_df: DataFrame) -> Change:
        """Build an upsert against `version` that can be committed together with other changes."""
        if self.name not in version:
            return Change({self.name: updates_df})
        expected_dtypes = version.read(self.name).dtypes
        if dict(updates_df.dtypes) != dict(expected_dtypes):
            raise ValueError(
                f"Table {self.name} has the columns {expected_dtypes}, not {updates_df.dtypes}."
            )
        if version.n_commits(self._pending) < self.max_pending:
            return Change(
                {self._pending: updates_df.withColumn(_COMMIT, F.lit(version.number))}
            )
        compacted_df = upsert(self.read(version), updates_df, self.key)
        return Change({self.name: compacted_df}, clear=[self.name, self._pending])

    @property
    def _pending(self) -> str:
        return f"{self.name}_upserts"

    def _latest(self) -> Version:
        return Version.latest(self.spark, self.root)
