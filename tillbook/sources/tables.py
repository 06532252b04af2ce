"""Named Parquet tables stored in a directory, without a metastore."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.joins import filter_by_keys
from tillbook.sources import files

_WRITING, _FINISHED = "writing", "finished"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def append_missing(path: str, rows: DataFrame, key: str) -> None:
    """Append the `rows` missing from a Parquet table, counting duplicates as in EXCEPT ALL.

    The operation is idempotent, and a retry after an interruption appends only the remaining rows.
    Only existing rows whose `key` occurs in `rows` are compared.
    """
    spark = rows.sparkSession
    if files.contains_data(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        rows = rows.exceptAll(filter_by_keys(existing_df, rows, key))
    rows.write.parquet(path, mode="append")


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as `<name>.parquet`.

    In-progress overwrites are tracked in the `_states` subdirectory rather than through Spark's
    `_SUCCESS` markers, which a table may not have.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{name}.parquet"

    def names(self) -> list[str]:
        """List all table names, including those of incomplete tables."""
        entries = files.list_names(self.spark, self.root)
        return sorted(
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        )

    def is_complete(self, name: str) -> bool:
        """Return whether the table exists, from any writer, and has no unfinished `replace`."""
        state_path = self._state_path(name)
        if (
            files.exists(self.spark, state_path)
            and files.read_text(self.spark, state_path) == _WRITING
        ):
            return False
        return files.contains_data(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Passing `schema` avoids a schema inference job."""
        return self.spark.read.load(self.path(name), format="parquet", schema=schema)

    def define(self, name: str, schema: StructType) -> DataFrame:
        """Create an empty table with the given schema, replacing any existing table."""
        return self.replace(name, empty_dataframe(self.spark, schema))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the stored table."""
        files.write_text(self.spark, self._state_path(name), _WRITING)
        rows.write.parquet(self.path(name), mode="overwrite")
        files.write_text(self.spark, self._state_path(name), _FINISHED)
        return self.read(name, rows.schema)

    def create_if_absent(self, name: str, rows: DataFrame) -> DataFrame:
        """Return the stored table, writing `rows` only if it is missing or incomplete."""
        return self.read(name) if self.is_complete(name) else self.replace(name, rows)

    def append(
        self, name: str, rows: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Append `rows`, aligned by column name and cast to the schema, and return the table."""
        schema = schema or self.read(name).schema
        rows.select(*schema.names).to(schema).write.parquet(
            self.path(name), mode="append"
        )
        return self.read(name, schema)

    def _state_path(self, name: str) -> str:
        return f"{self.root}/_states/{name}"
