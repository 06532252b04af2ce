"""Table specifications and whole-table constraint checks.

Parquet does not enforce keys, check constraints or defaults, so they are declared as metadata here.
Each check returns violations as (rule, key_value, n_rows); an empty result means that it passed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillbook.functions.columns import column, quote_identifier

_VIOLATION_COLUMNS = ("rule", "key_value", "n_rows")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        check: A SQL predicate that must not be false. As in SQL, null passes.
        references: The parent table of this foreign key. Its primary key must have the same name.
    """

    name: str
    data_type: DataType
    required: bool = True
    unique: bool = False
    default: bool | int | str | None = None
    check: str | None = None
    references: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns. The first column is its primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        """The declared columns and types."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def primary_key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def keys(self) -> list[str]:
        """The columns that must be unique, starting with the primary key."""
        return [
            self.primary_key,
            *(field.name for field in self.fields[1:] if field.unique),
        ]

    @property
    def references(self) -> dict[str, str]:
        """The parent table of each foreign key column."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    def rule_name(self, column_name: str) -> str:
        """Return the name used in reports for a constraint on `column_name`."""
        return f"{self.name}.{column_name}"

    def null_faults(self) -> dict[str, str]:
        """Map each required column to a SQL predicate matching its NOT NULL violations."""
        return {
            f.name: f"{quote_identifier(f.name)} IS NULL"
            for f in self.fields
            if f.required
        }

    def check_faults(self) -> dict[str, str]:
        """Map each column with a CHECK constraint to a SQL predicate matching its violations."""
        return {f.name: f"({f.check}) IS FALSE" for f in self.fields if f.check}


def any_violation(predicates: Mapping[str, str]) -> Column:
    """Return a condition that is true if any of the violation predicates matches."""
    return F.expr(" OR ".join(predicates.values()) or "false")


def apply_defaults(
    df: DataFrame, spec: TableSpec, omitted: str | None = None
) -> DataFrame:
    """Fill omitted columns with their declared defaults, preserving explicit nulls.

    A column is omitted if `df` lacks it, or in rows where the flag column `omitted` is true.
    """

    def get_default(field: Field) -> Column:
        return F.lit(field.default).cast(field.data_type)

    default_exprs = {}
    for field in spec.fields:
        if field.name not in df.columns:
            default_exprs[field.name] = get_default(field)
        elif omitted and field.default is not None:
            input_value = column(field.name)
            default_exprs[field.name] = F.when(
                column(omitted), get_default(field)
            ).otherwise(input_value)
    return df.withColumns(default_exprs)


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return null or duplicate primary key values."""
    counts = _count_violations_by_value(df, spec, spec.primary_key)
    return counts.filter((F.col("n_rows") > 1) | F.col("key_value").isNull())


def check_unique(df: DataFrame, spec: TableSpec, column_name: str) -> DataFrame:
    """Return duplicate values of `column_name`, ignoring nulls."""
    return _count_violations_by_value(
        df.filter(F.col(column_name).isNotNull()), spec, column_name
    ).filter(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count NOT NULL violations by column and primary key."""
    return _count_violations_by_key(df, spec, spec.null_faults())


def check_predicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count CHECK constraint violations by column and primary key."""
    return _count_violations_by_key(df, spec, spec.check_faults())


def check_foreign_key(
    df: DataFrame, spec: TableSpec, column_name: str, parent: DataFrame
) -> DataFrame:
    """Return values of `column_name` that are missing from `parent`. Null foreign keys pass."""
    # Aggregate both sides together: Spark would push an anti join below the count and shuffle
    # every referencing row instead of one row per value per task.
    references = df.select(column_name, F.lit(False).alias("is_parent"))
    values = references.union(parent.select(column_name, F.lit(True))).filter(
        F.col(column_name).isNotNull()
    )
    return (
        values.groupBy(column_name)
        .agg(F.count("*").alias("n_rows"), F.bool_or("is_parent").alias("exists"))
        .filter(~F.col("exists"))
        .select(F.lit(spec.rule_name(column_name)), column_name, "n_rows")
        .toDF(*_VIOLATION_COLUMNS)
    )


def _count_violations_by_value(
    df: DataFrame, spec: TableSpec, column_name: str
) -> DataFrame:
    counts = df.groupBy(column_name).count()
    return counts.select(F.lit(spec.rule_name(column_name)), "*").toDF(
        *_VIOLATION_COLUMNS
    )


def _count_violations_by_key(
    df: DataFrame, spec: TableSpec, predicates: Mapping[str, str]
) -> DataFrame:
    violated_rules = [
        F.when(F.expr(predicate), spec.rule_name(name))
        for name, predicate in predicates.items()
    ]
    return (
        df.filter(any_violation(predicates))
        .select(
            F.explode(F.array(*violated_rules).cast("array<string>")), spec.primary_key
        )
        .toDF("rule", "key_value")
        .filter(F.col("rule").isNotNull())
        .groupBy("rule", "key_value")
        .agg(F.count("*").alias("n_rows"))
    )
