"""Expressions that work on columns of any name and type.

Throughout the package, expressions applied to every column of a table are written as SQL
strings. Building them then takes a single JVM call instead of dozens per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark accepts special characters, e.g. dots in CSV headers."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name."""
    return F.col(quoted(name))


def sql_string(text: str) -> str:
    """Return `text` as a SQL string literal, also escaping `$` to prevent `${...}` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Return a SQL `IDENTIFIER` clause for the column with this literal name."""
    return f"IDENTIFIER({sql_string(quoted(name))})"


def serialize_row(columns: Sequence[str]) -> Column:
    """Serialize the columns to a string that is equal for two rows only if all values match.

    Each value is length-prefixed, so nulls and embedded separators cannot make field boundaries
    ambiguous.
    """
    string_exprs = [f"string({quote_identifier(name)})" for name in columns]
    concat_args = ", ".join(
        f"string(octet_length({expr})), {expr}, ';'" for expr in string_exprs
    )
    return F.expr(f"concat_ws(':', {concat_args})")


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, to replace them in shuffles or in state."""
    return F.unhex(F.sha2(serialize_row(columns), 256))


def seeded_integer(key: Column, low: int, high: int, seed: int) -> Column:
    """Return a uniform pseudo-random integer in `[low, high]`, determined by `key` and `seed`.

    Unlike `rand`, it does not depend on partitioning, so a retried task produces the same values.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") % (high - low + 1)
        + low
    )
